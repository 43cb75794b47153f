"""The command-line jobs write their tables where the caller says."""

from __future__ import annotations

from feedwright.__main__ import main
from feedwright.plans import sales, topics

from compare import assert_same_bag, spark_to_pandas


def test_sales_lines_job_writes_table_and_quarantine(spark, sf0001, tmp_path):
    target, quarantine = str(tmp_path / "sales"), str(tmp_path / "quarantine")
    main(["sales-lines", "--feeds", sf0001, "--target", target, "--quarantine", quarantine])
    assert_same_bag(spark_to_pandas(spark.read.parquet(target)),
                    spark_to_pandas(sales.sales_lines(spark, sf0001)))
    assert spark.read.parquet(quarantine).count() == topics.quarantine_bad_messages(
        spark, sf0001).filter("topic IN ('OPSDB.AR.HZ_PARTIES', 'OPSDB.HR.HR_ALL_ORGANIZATION_UNITS')").count()


def test_mirror_job_resumes_on_its_state(spark, sf0001, tmp_path):
    args = ["order-headers-mirror", "--feeds", sf0001, "--target", str(tmp_path / "mirror"),
            "--state", str(tmp_path / "state")]
    main(args)
    main(args)
    assert spark.read.parquet(str(tmp_path / "mirror")).count() == \
        sales.Feeds(spark, sf0001).order_headers.count()

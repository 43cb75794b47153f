"""Replace personal data and secrets by surrogates of the same kind and format.

The same person, address or number gets the same surrogate in every document,
and different ones get different surrogates. Surrogates follow from a secret
key, so nobody without it can tell which entity a surrogate stands for. All
work is done by Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.columns import unused_name
from feedwright.session import ensure_checkpoint_dir

TITLES = {
    "m": ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Sr", "господин", "Господин", "κύριος", "Κύριος"],
    "f": ["Mrs", "Ms", "Miss", "Madam", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа", "Госпожа", "κυρία", "Κυρία"],
    "": ["Dr", "Prof"],
}
#: In capitals these are rather words of a headline than titles.
_NO_TITLES_IN_CAPITALS = {"M", "SIR", "MISS", "MADAM"}
_TITLE = {g: rf"(?:{'|'.join(dict.fromkeys(t + [x.upper() for x in t if x.upper() not in _NO_TITLES_IN_CAPITALS]))})\.? "
          for g, t in TITLES.items()}
#: A word of a name ends before a possessive 's, and is no title of the name that follows.
_WORD = rf"(?!(?:{'|'.join(_TITLE.values())})\p{{Lu}})\p{{Lu}}(?:\p{{L}}|['’-](?=\p{{L}})(?!s(?!\p{{L}})))++"
_NAME = rf"{_WORD}(?: {_WORD}){{0,2}}"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
#: What may stand between two digits of an international phone number: a separator, and brackets that open and close.
_GAP = r"(?:(?<=\(\d{1,5})\))?[ \u00A0./-]?(?:\((?=\d{1,5}\)))?"
#: Such numbers have 7 to 15 digits, 11 if they begin with 1. One written together ends before the next space.
_PHONE = rf"\+(?:\((?=\d{{1,5}}\)))?(?:1(?:{_GAP}\d){{10}}|\d{{11,15}}|\d(?:{_GAP}\d){{6,14}})(?!\d)"
#: Eight groups, or fewer around two colons; the first one is long, so that names in program code don't match.
_IPV6 = (r"(?=[0-9a-fA-F]{3,4}:[0-9a-fA-F:]*\d)(?:(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}"
         r"|(?:[0-9a-fA-F]{1,4}:){1,6}(?::[0-9a-fA-F]{1,4}){1,6})(?![\p{L}\p{N}:])")
#: Country, check digits and 11 to 30 more characters, written together or in fours.
_IBAN = (r"(?=[A-Z]{2}\d{2}(?: ?[A-Z0-9]){11,30}(?![\p{L}\p{N}]))[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}"
         r"(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])")
_SECRET = r"(?i:password|passwd|secret|token|api[_-]?key)\s?[=:]\s?[\"']?"
_STARTS_WITH_TITLE = "|".join(f"{t}{_NAME}" for t in _TITLE.values())
_TITLED = rf"(?<![\p{{L}}\p{{N}}])(?=[\p{{Lu}}гκ])(?:{_STARTS_WITH_TITLE})"
#: Stands for the words of names that a document has after titles.
_KNOWN = "<known>"
_KNOWN_WORD = rf"(?=\p{{Lu}})(?iu:{_KNOWN})(?![\p{{L}}\p{{N}}])"
#: Entities begin where no letter or digit stands before them, and what may follow depends on the first character.
ENTITY = (
    r"(?<![\p{L}\p{N}])(?:"
    r"(?=[\p{L}\p{N}._%-])(?<![._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
    rf"|(?=[\p{{Lu}}гκ])(?:{_STARTS_WITH_TITLE}|AKIA[0-9A-Z]{{16}}(?![\p{{L}}\p{{N}}])|{_IBAN})"
    rf"|(?=[PpSsTtAa]){_SECRET}[^\s\"']{{6,}}"
    rf"|{_IPV6}"
    r"|(?=[0-9]*[a-fA-F])[0-9a-fA-F]{32,64}(?![\p{L}\p{N}])"
    r"|(?=[+(\d])(?:"
    rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
    rf"|{_PHONE}"
    r"|(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|\d{3}-\d{2}-\d{4}(?!\d)"
    r"|(?:\d{4}[ -]?){3}\d{4}(?!\d)|\d{4}[ -]?\d{6}[ -]?\d{5}(?!\d))"
    rf"|{_KNOWN_WORD}(?: (?![\p{{L}}\p{{N}}._%+-]++@){_KNOWN_WORD}){{0,2}})")

#: Consonants, vowels, and the endings of men's and women's names in each script.
SCRIPTS = {
    "latin": ("bdfgklmnprstvz", "aeiou", "n", "na"),
    "cyrillic": ("бвгдзклмнпрст", "аеиоу", "н", "на"),
    "greek": ("βγδζκλμνπρστφ", "αειου", "ς", "να"),
}


def _between(c: Column, first: str, last: str) -> Column:
    return (c >= first) & (c <= last)


def _characters(text: Column, change) -> Column:
    """The text with every character passed through ``change(character, position from 1)``."""
    each = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: change(F.substr(text, i, F.lit(1)), i))
    return F.when(F.length(text) == 0, "").otherwise(F.array_join(each, ""))


def _drawn(seed: Column, step: Column, i: Column, below: int) -> Column:
    return F.pmod(F.xxhash64(seed, step, i.cast("int")), F.lit(below))


#: Attempts at a surrogate of the original's length. If others have all of these, the supply is short and it grows.
ATTEMPTS = 8
#: Stands for any symbol in the shape of a secret, and what may take its place.
_SYMBOL, _SYMBOLS = "#", "!#$%&*+-=?@^_~"


def _filled(shape: Column, seed: Column, step: Column, letters: int = 26, symbols: bool = False) -> Column:
    """Random digits for the digits of a shape, random letters for its letters and, if asked, symbols for its symbols."""
    def change(c: Column, i: Column) -> Column:
        letter = F.char((F.lit(97) + _drawn(seed, step, i, letters)).cast("int"))
        return (F.when(_between(c, "0", "9"), _drawn(seed, step, i, 10).cast("string"))
                 .when(_between(c, "a", "z"), letter).when(_between(c, "A", "Z"), F.upper(letter))
                 .when(F.lit(symbols) & (c == _SYMBOL), F.substr(F.lit(_SYMBOLS), _drawn(seed, step, i, len(_SYMBOLS)).cast("int") + 1, F.lit(1)))
                 .otherwise(c))
    return _characters(shape, change)


def _name(script: str, kind: Column, seed: Column, step: Column) -> Column:
    """A name of three syllables, more with every step, with the ending of its gender."""
    consonants, vowels, male, female = SCRIPTS[script]

    def syllable(i: Column) -> Column:
        pick = lambda letters, n: F.substr(F.lit(letters), (_drawn(seed, step, i * 2 + n, len(letters)) + 1).cast("int"), F.lit(1))
        return F.concat(pick(consonants, 0), pick(vowels, 1))

    word = F.array_join(F.transform(F.sequence(F.lit(1), step + 3), syllable), "")
    ending = F.when(kind == "given m", male).when(kind == "given f", female).otherwise("")
    return F.initcap(F.concat(word, ending))


def surrogate(kind: Column, shape: Column, seed: Column, step: Column) -> Column:
    """The surrogate for an entity's seed. ``step`` gives further ones, where earlier ones are taken.

    After some attempts numbers, secrets and addresses get longer with every
    step, so there is one for everybody in the end.
    """
    part = lambda n: F.split_part(shape, F.lit("@"), F.lit(n))
    octets = [(_drawn(seed, step, F.lit(i), 254) + 1).cast("string") for i in range(4)]
    more = _filled(F.repeat(F.lit("0"), step), F.concat(seed, F.lit("+")), step)
    longer = _filled(F.repeat(F.lit("0"), F.greatest(step - ATTEMPTS, F.lit(0))), F.concat(seed, F.lit("+")), step)
    names = F.when(shape == "cyrillic", _name("cyrillic", kind, seed, step)).when(
        shape == "greek", _name("greek", kind, seed, step)).otherwise(_name("latin", kind, seed, step))
    return (F.when(kind == "email", F.concat(_filled(part(1), seed, step), more, F.lit("@"),
                                             _filled(part(2), F.concat(seed, F.lit("@")), step), F.lit(".example.com")))
             .when(kind == "ip", F.concat(F.concat_ws(".", *octets), F.when(longer == "", "").otherwise(F.concat(F.lit("."), longer))))
             .when(kind == "number", F.concat(F.substr(shape, F.lit(1), F.lit(1)),
                                              _filled(F.substr(shape, F.lit(2)), seed, step), longer))
             .when(kind == "hex", F.concat(_filled(shape, seed, step, 6), longer))
             .when(kind == "secret", F.concat(_filled(shape, seed, step, symbols=True), longer)).otherwise(names))


def _shape(text: Column) -> Column:
    for pattern, sign in ((r"\d", "0"), (r"\p{Lu}", "A"), (r"[\p{L}&&[^A]]", "a")):
        text = F.regexp_replace(text, pattern, sign)
    return text


def _titled_words(match: Column) -> tuple[Column, Column, Callable[[Column, Column], Column]]:
    """The title of a match, if any, the words after it, and what gives a word's kind from the word and its position."""
    title = F.regexp_extract(match, f"^(?:{'|'.join(_TITLE.values())})", 0)
    words = F.split(F.substr(match, F.length(title) + 1), " ")
    gender = F.when(match.rlike(f"^{_TITLE['m']}"), " m").when(match.rlike(f"^{_TITLE['f']}"), " f").otherwise("")
    return title, words, lambda w, i: F.when(i == F.size(words) - 1, "surname").otherwise(F.concat(F.lit("given"), gender))


def _known_names(text: Column) -> Column:
    """The words of all names that stand after a title in a text, with their kinds, long ones first."""
    def named(match: Column) -> Column:
        _, words, kind = _titled_words(match)
        return F.transform(words, lambda w, i: F.struct((-F.length(w)).alias("order"), w.alias("word"), kind(w, i).alias("kind")))

    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(_TITLED), F.lit(0)), named))))


def _entities_with(known: Column) -> Column:
    """The pattern of entities in a text with these known names."""
    words = F.concat(F.array(F.lit("(?!)")), F.array_distinct(known["word"]))  # the first one matches nothing
    return F.replace(F.lit(ENTITY), F.lit(_KNOWN), F.array_join(words, "|"))


def _parts(match: Column, known: Column, key: str) -> Column:
    """What a match is made of: text to keep, then an entity with its kind, seed and shape.

    Only names have several parts, one for each word, so that a surname has one
    surrogate with and without the given name.
    """
    title, words, kind_after_title = _titled_words(match)
    label = F.regexp_extract(match, rf"^(?:{_SECRET}|AKIA|[A-Z]{{2}}(?=\d{{2}}[A-Z0-9 ]{{11,}}$))", 0)

    def part(before: Column, shown: Column, kind: Column, id: Column, shape: Column) -> Column:
        return F.struct(before.alias("before"), shown.alias("shown"), kind.alias("kind"), shape.alias("shape"),
                        F.sha2(F.concat_ws("\n", F.lit(key), F.split_part(kind, F.lit(" "), F.lit(1)), id), 256).alias("seed"))

    rest = F.substr(match, F.length(label) + 1)
    digits = F.regexp_replace(match, r"\D", "")
    email = F.lower(match)
    plain = F.when((label == "") & match.contains("@"), part(F.lit(""), match, F.lit("email"), email, F.concat(
        _shape(F.split_part(email, F.lit("@"), F.lit(1))), F.lit("@"),
        _shape(F.split_part(F.split_part(email, F.lit("@"), F.lit(2)), F.lit("."), F.lit(1)))))
    ).when((label != "") | match.rlike(r"^[0-9a-fA-F]{32,}$|^[0-9a-fA-F]+:[0-9a-fA-F:]+$"), part(
        label, rest, F.when(rest.rlike("^[0-9a-fA-F]+(?::[0-9a-fA-F:]+)?$"), "hex").otherwise("secret"), rest,
        F.when(rest.rlike("^[0-9a-fA-F:]+$"), _shape(rest)).otherwise(F.regexp_replace(_shape(rest), "[^0Aa ]", _SYMBOL)))
    ).when(match.rlike(rf"^(?:{_OCTET}\.){{3}}{_OCTET}$"), part(F.lit(""), match, F.lit("ip"), match, F.lit(""))
    ).otherwise(part(F.lit(""), match, F.lit("number"), digits, F.concat(
        F.substr(digits, F.lit(1), F.lit(1)), F.repeat(F.lit("0"), F.length(digits) - 1))))

    script = lambda w: F.when(w.rlike(r"\p{IsCyrillic}"), "cyrillic").when(w.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")
    is_word = lambda w: lambda k: F.lower(k["word"]) == F.lower(w)

    def known_kind(w: Column, i: Column) -> Column:
        """The kind a word has after a title; of several, the one that fits its place."""
        fits = lambda k: (k["kind"] == "surname") == (i == F.size(words) - 1)
        return F.array_max(F.transform(F.filter(known, is_word(w)), lambda k: F.struct(fits(k).alias("fits"), k["kind"].alias("kind"))))["kind"]

    named = F.transform(words, lambda w, i: part(
        F.when(i == 0, title).otherwise(" "), w,
        F.when(title != "", kind_after_title(w, i)).otherwise(known_kind(w, i)), F.lower(w), script(w)))
    return F.when((title != "") | F.exists(known, is_word(F.split_part(match, F.lit(" "), F.lit(1)))), named).otherwise(F.array(plain))


def _shown_like(value: Column, original: Column, kind: Column) -> Column:
    """Numbers take the original's grouping; e-mail addresses and names its capitals."""
    digit_at = lambda i: F.length(F.regexp_replace(F.substr(original, F.lit(1), i), r"\D", ""))
    grouped = _characters(original, lambda c, i: F.when(_between(c, "0", "9"), F.substr(value, digit_at(i), F.lit(1))).otherwise(c))
    grouped = F.concat(grouped, F.substr(value, digit_at(F.length(original)) + 1))
    capitals = ~kind.isin("secret", "hex") & (F.upper(original) == original) & (F.lower(original) != original)
    return F.when(kind == "number", grouped).when(capitals, F.upper(value)).otherwise(value)


def _taken_steps(entities: DataFrame) -> DataFrame:
    """Seeds whose first surrogate another entity has, with the step that gives them one of their own.

    Of entities with the same surrogate, the one with the least seed keeps it;
    the others move on and are compared with all again, until none clash.
    """
    ensure_checkpoint_dir(entities.sparkSession)
    group = F.split_part("kind", F.lit(" "), F.lit(1))  # men's and women's names are compared with each other
    table = entities.groupBy("seed").agg(F.min("kind").alias("kind"), F.min("shape").alias("shape")).withColumn("step", F.lit(0))
    while True:
        table = table.withColumn("value", surrogate(F.col("kind"), F.col("shape"), F.col("seed"), F.col("step"))).checkpoint()
        clashes = (table.groupBy(group.alias("group"), "value").agg(F.min("seed").alias("keeps"), F.count("*").alias("n"))
                        .filter("n > 1").select(F.struct("group", "value", "keeps").alias("clash")))
        if clashes.isEmpty():
            return table.filter("step > 0").select("seed", "step")
        table = table.join(clashes, (group == F.col("clash.group")) & (F.col("value") == F.col("clash.value")), "left").select(
            "seed", "kind", "shape", (F.col("step") + F.when(F.col("seed") > F.col("clash.keeps"), 1).otherwise(0)).alias("step"))


def replace_entities(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace every e-mail address, name after a title, secret, IP address, phone, card, account and identity number.

    Words of a name that stands after a title are replaced wherever else the
    same document has them with a capital, so it still speaks of one person.
    ``text`` changes only where such an entity stands; null stays null.
    ``n_entities`` is added, replacing a column of that name. The same ``key``
    gives the same surrogates in every run, but for the few entities whose
    surrogate another one of the run has. What is written between steps holds
    keyed hashes and surrogates, never an entity.
    """
    whole, name = F.coalesce(F.col(text), F.lit("")), unused_name(docs, "new")
    id = F.struct(F.xxhash64(whole).alias("a"), F.xxhash64(F.lit("text"), whole).alias("b"))
    matches = F.regexp_extract_all(F.col("text"), _entities_with(F.col("known")), F.lit(0))
    # The outer form keeps Spark from searching each text once more to see whether there is anything to explode.
    found = (docs.select(id.alias("doc"), F.col(text).alias("text"), _known_names(F.col(text)).alias("known"))
                 .select("doc", "known", F.posexplode_outer(matches).alias("at", "match")).filter("match is not null")
                 .select("doc", "at", F.posexplode(_parts(F.col("match"), F.col("known"), key)).alias("nth", "part"))
                 .select("doc", "at", "nth", "part.*"))
    steps = _taken_steps(found.select("seed", "kind", "shape").distinct())
    value = surrogate(F.col("kind"), F.col("shape"), F.col("seed"), F.coalesce("step", F.lit(0)))
    ready = (found.join(steps, "seed", "left")
                  .withColumn("out", F.concat("before", _shown_like(value, F.col("shown"), F.col("kind"))))
                  .groupBy("doc", "at").agg(F.array_sort(F.collect_set(F.struct("nth", "out"))).alias("parts"))
                  .groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("at", F.array_join("parts.out", "").alias("out")))).alias("all"))
                  .select(F.struct("doc.a", "doc.b", F.col("all.out").alias("out")).alias(name)))
    new = F.col(f"{name}.out")
    changed = F.array_join(F.zip_with(F.split(whole, _entities_with(_known_names(whole)), -1), new, lambda t, n: F.concat(t, F.coalesce(n, F.lit("")))), "")
    return (docs.join(ready, (id["a"] == F.col(f"{name}.a")) & (id["b"] == F.col(f"{name}.b")), "left")
                .withColumns({"n_entities": F.coalesce(F.size(new), F.lit(0)).cast("bigint"),
                              text: F.when(new.isNull(), F.col(text)).otherwise(changed)}).drop(name))


def documents_with_surrogates(spark: SparkSession, base: str, key: str = "change me") -> DataFrame:
    """Every document with its personal data and secrets replaced."""
    return replace_entities(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"), key)

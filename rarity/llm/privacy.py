"""Personal data in texts, and the words that give it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarity.operators.joins import join_small
from rarity.session import shared_dir

# In the order in which spans that start together are listed.
KINDS = ("email", "ip", "card", "phone", "term")
# A match starts where a run of its characters starts, or where the last match ended; possessive
# quantifiers keep the search linear and its stack flat on very long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must contain for a search to be worth while.
HINTS = {"email": "@", "ip": ".", "phone": "+"}
TERM = r"(?<!\S)\p{L}{3,40}(?=[.,;:!?]*(?:\s|$))"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the weighted digit sum is a multiple of ten."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=.)", ""))
        return F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def matches(text: Column, pattern: Column, kind: str) -> Column:
    """Leftmost non-overlapping matches as (start, stop, rank, value), in code points, stop exclusive.

    The text between the matches gives their positions.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    empty = F.array().cast("array<struct<start:int,stop:int,rank:int,value:string>>")

    def place(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["before"])
        stop = start + F.length(pair["value"])
        item = F.struct(start.alias("start"), stop.alias("stop"), F.lit(KINDS.index(kind)).alias("rank"), pair["value"].alias("value"))
        return F.struct(stop.alias("at"), F.concat(state["out"], F.array(item)).alias("out"))

    pairs = F.zip_with(F.slice(between, 1, F.size(found)), found, lambda b, v: F.struct(b.alias("before"), v.alias("value")))
    start = F.struct(F.lit(0).alias("at"), empty.alias("out"))
    return F.when(F.size(found) > 0, F.aggregate(pairs, start, place, lambda s: s["out"])).otherwise(empty)


def personal_data(text: Column) -> Column:
    """Emails, IP addresses, payment cards and phone numbers in a text, in order of their start.

    Matches that fail their check (parts up to 255, Luhn sum, number of digits) are
    dropped.  A text without any, or null, gives an empty array.
    """
    text = F.coalesce(text, F.lit(""))
    none = F.array().cast("array<struct<start:int,stop:int,rank:int,value:string>>")
    found = []
    for kind, pattern in PATTERNS.items():
        kept = _checked(matches(text, F.lit(pattern), kind), kind)
        found.append(F.when(F.contains(text, F.lit(HINTS[kind])), kept).otherwise(none) if kind in HINTS else kept)
    return _in_order(F.concat(*found))


def _checked(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda m: _valid(kind, m["value"]))


def of_kind(spans: Column, kind: str) -> Column:
    """How many spans are of one kind."""
    return F.size(F.filter(spans, lambda m: m["rank"] == KINDS.index(kind))).cast("long")


def _in_order(spans: Column) -> Column:
    return F.array_sort(F.transform(spans, lambda m: F.struct(m["start"], m["rank"], m["stop"], m["value"])))


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:stop, joined by commas."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(
        spans, lambda m: F.concat_ws(":", F.get(kinds, m["rank"]), m["start"].cast("string"), m["stop"].cast("string"))
    ), ",")


def _words(text: Column) -> Column:
    """The different words of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0)))


def disclosing_terms(texts: DataFrame, disclosure: float = 0.9) -> DataFrame:
    """Words that nearly reveal a person's data by themselves, from corpus co-occurrence.

    ``texts`` has a column ``text``.  The entities are the values of the personal data,
    however rare.  A word that stands anywhere in a text with an entity discloses
    PMI(entity, word) / IC(entity) of it: 1 if the word occurs only with the entity,
    0 if it tells nothing.  Words that reach ``disclosure`` with an entity are returned
    as ``term`` (lower case).  A value of a single text is thus disclosed by every word
    that hardly any other text has.  Texts that occur several times count once.
    """
    texts = texts.select("text", F.xxhash64("text").alias("hash"))
    copies = texts.groupBy("hash").agg(F.count("*").alias("copies")).checkpoint()
    total = float(copies.count())
    texts = join_small(texts, copies.where("copies > 1"), ["hash"], "left")
    texts = texts.select("hash", "text", (1 / F.coalesce("copies", F.lit(1))).alias("share"))
    number = F.round(F.sum("share"))

    values = F.array_distinct(F.transform("base", lambda m: F.xxhash64(m["rank"], F.lower(m["value"]))))
    personal = (
        computed_once(texts, "base", personal_data(F.col("text"))).where(F.size("base") > 0)
        .select("hash", "share", values.alias("entities"), _words(F.col("text")).alias("words")).checkpoint()
    )
    # Values that stand in the same texts go with the same words, so one of them speaks for all.
    entities = (
        personal.select("hash", "share", F.explode("entities").alias("entity")).groupBy("entity")
        .agg(number.alias("n_entity"), F.sum(F.col("hash").cast("decimal(20,0)")).alias("place"))
        .groupBy("n_entity", "place").agg(F.min("entity").alias("entity")).select("entity", "n_entity").checkpoint()
    )
    pairs = (
        join_small(personal.select("share", "words", F.explode("entities").alias("entity")), entities, ["entity"])
        .select("share", "entity", "n_entity", F.explode("words").alias("term"))
        .groupBy("entity", "n_entity", "term").agg(number.alias("n_both"))
    )
    spread = texts.select("share", F.explode(_words(F.col("text"))).alias("term")).groupBy("term").agg(number.alias("n_term"))
    shared = F.log(F.lit(total) * F.col("n_both") / (F.col("n_entity") * F.col("n_term")))
    whole = F.log(F.greatest(F.lit(total), F.col("n_entity") + 1.0) / F.col("n_entity"))
    return pairs.join(spread, "term").where(shared >= disclosure * whole).select("term").distinct().checkpoint()


def _with_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The given terms that each text contains; the text itself is dropped."""
    others = [c for c in texts.columns if c != "text"]
    return join_small(texts.select(*others, F.explode(_words(F.col("text"))).alias("term")), terms, ["term"])


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that later expressions refer to instead of repeating its computation.

    The optimizer copies a projected expression into each of its uses; it cannot
    do so with the output of a generator, here one of a single element.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def with_spans(documents: DataFrame, text_col: str) -> DataFrame:
    """Adds ``base``, the personal data in each text, and ``spans``, with the disclosing terms as well.

    Terms inside personal data are not listed again.  Null texts count as empty
    and have no spans.  Existing columns named ``base`` and ``spans`` are replaced.
    """
    shared_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    terms = disclosing_terms(documents.select(text.alias("text")))
    marked = _with_terms(documents.select(text.alias("text"), F.xxhash64(text).alias("_hash")), terms)
    marked = marked.groupBy("_hash").agg(F.array_join(F.array_sort(F.collect_set("term")), "|").alias("_terms")).checkpoint()
    joined = join_small(documents.withColumn("_hash", F.xxhash64(text)), marked, ["_hash"], "left", max_rows=100_000)
    pattern = F.concat(F.lit(r"(?iu)(?<!\S)(?:"), F.col("_terms"), F.lit(r")(?=[.,;:!?]*(?:\s|$))"))
    none = F.array().cast("array<struct<start:int,rank:int,stop:int,value:string>>")
    extra = F.when(F.col("_terms").isNotNull(), _in_order(matches(text, pattern, "term"))).otherwise(none)
    outside = F.filter("_extra", lambda t: ~F.exists("base", lambda m: (m["start"] < t["stop"]) & (t["start"] < m["stop"])))
    found = computed_once(computed_once(joined, "base", personal_data(F.col(text_col))), "_extra", extra)
    return computed_once(found, "spans", F.array_sort(F.concat("base", outside))).drop("_hash", "_terms", "_extra")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans become one. Null stays null."""
    kinds = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])

    def copy(state: Column, m: Column) -> Column:
        between = F.substring(text, state["at"] + 1, m["start"] - state["at"])
        more = F.when(m["start"] >= state["at"], F.concat(state["out"], between, F.get(kinds, m["rank"]))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], m["stop"]).alias("at"), more.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = F.aggregate(spans, start, copy, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, rest).otherwise(text)

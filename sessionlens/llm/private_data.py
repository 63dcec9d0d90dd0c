"""Personal data in texts: exact rules, and boosted trees over further candidates.

Patterns with a rule (`RULED`: e-mail, IP address, card and phone numbers) give
the base spans: every match whose rule holds.  Looser patterns propose further
spans, which may overlap: matches that failed their rule, secrets, and phone
numbers without a country code.  Gradient boosted trees score them by their
format and by what stands around them.  They learn from the candidates whose
truth a rule or an assignment such as ``token = "..."`` tells, and a threshold
set on candidates that they did not learn from keeps only scores at which at
least `PRECISION` of those were right.

All work is done by built-in expressions and Spark's own trees.  A match's
place follows from the lengths of the text before and between the matches, so
each pattern needs two passes over a text and no row leaves its task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.tables import stored, text_rows
from sessionlens.sources.tables import read_table

PRECISION = 0.95

# Labelled candidates that the trees learn from, at most; picked by a hash.
MAX_LABELLED = 20_000

# Matches whose places are worked out together.
PART = 100

# Patterns with a rule, in the order in which spans with the same start are listed.  Repetitions are possessive and
# matches start at the start of a run of fitting characters, which finds the same matches in linear time.
RULED = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9_])(?=[A-Za-z_]*+[0-9])(?=[0-9_]*+[A-Za-z])[A-Za-z0-9_]{16,}+",
    "number": r"(?<![0-9+(]|\+[0-9]\x20)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
KINDS = [*RULED, *PROPOSED]

# What every match of a pattern holds; texts without it are not searched.
_NEEDS = {"email": "@", "phone": "+"}

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_NAMED_SECRET = r"(?i)(?:token|key|secret|password)\W{1,5}$"
_MATCH = "struct<kind: int, found: string, before: string, start: int, end: int>"


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Matches of a pattern in order: kind, text, the 24 characters before it, start and end in code points."""
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    gaps = F.zip_with(found, between, lambda m, b: F.struct(m.alias("found"), F.right(b, F.lit(24)).alias("before"), F.length(b).alias("gap")))
    whole = F.filter(gaps, lambda m: m["found"].isNotNull())

    def place(state: Column, m: Column) -> Column:
        begin = state["at"] + m["gap"]
        end = begin + F.length(m["found"])
        match = F.struct(F.lit(KINDS.index(kind)).alias("kind"), m["found"], m["before"], begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.array_append(state["out"], match).alias("out"))

    def place_part(state: Column, part: Column) -> Column:
        start = F.struct(state["at"].alias("at"), F.array().cast(f"array<{_MATCH}>").alias("out"))
        placed = lambda done: F.struct(done["at"].alias("at"), F.array_append(state["parts"], done["out"]).alias("parts"))
        return F.aggregate(part, start, place, placed)

    # Appending copies an array, so matches are gathered in short parts.
    parts = lambda found: F.transform(F.sequence(F.lit(0), F.floor(F.size(found) / PART).cast("int")), lambda i: F.slice(found, i * PART + 1, F.lit(PART)))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{_MATCH}>>").alias("parts"))
    placed = F.flatten(F.aggregate(F.transform(F.array(whole), parts)[0], start, place_part, lambda state: state["parts"]))
    need = _NEEDS.get(kind)
    return F.when(F.contains(text, F.lit(need)), placed).otherwise(F.array().cast(f"array<{_MATCH}>")) if need else placed


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _holds(match: Column) -> Column:
    """Whether a match of a ruled pattern keeps its rule."""
    digits = F.regexp_replace(match["found"], "[^0-9]", "")
    size = F.length(digits)
    rules = {
        "email": F.lit(True),
        "ip": match["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"),
        "card": F.when(size.between(14, 19), _luhn(digits)).otherwise(F.lit(False)),
        "phone": size.between(10, 15),
    }
    return reduce(lambda rest, kind: F.when(match["kind"] == KINDS.index(kind), rules[kind]).otherwise(rest), rules, F.lit(False))


def _features(found: str, before: str) -> dict[str, Column]:
    """Format and context of a candidate, without what its label is told by."""
    size = F.length(found)
    share = lambda letters: F.length(F.regexp_replace(found, f"[^{letters}]", "")) / size
    return {
        "size": size.cast("double"),
        "digits": share("0-9"),
        "lower": share("a-z"),
        "upper": share("A-Z"),
        "hex": share("0-9a-f"),
        "marks": share(r"@.+()\x20-"),
        "distinct": F.size(F.array_distinct(F.split(found, ""))) / size,
        "quoted": F.col(before).rlike("[\"'=:]$").cast("double"),
        "spaced": F.col(before).rlike(r"(?:^|\s)$").cast("double"),
    }


def find_matches(docs: DataFrame) -> DataFrame:
    """``row, doc_id, text_sha256, matches`` for every row: all matches of all patterns, with whether their rule holds."""
    text = F.col("text")
    every = F.concat(*[_matches(text, kind, pattern) for kind, pattern in (RULED | PROPOSED).items()])
    ruled = F.transform(F.col("every"), lambda m: m.withField("holds", _holds(m)))
    found = text_rows(docs).select("doc_id", F.sha2("text", 256).alias("text_sha256"), every.alias("every"))
    found = found.select("doc_id", "text_sha256", ruled.alias("matches"))
    return found.withColumn("row", F.monotonically_increasing_id())


def learned_spans(matches: DataFrame) -> DataFrame:
    """``row, extra``: spans beyond the rules that the trees select, for rows that have any."""
    one = matches.select("row", F.explode("matches").alias("m")).select("row", "m.*")
    named = F.col("before").rlike(_NAMED_SECRET)
    label = F.when(F.col("kind") < len(RULED), F.col("holds")).when(F.col("kind") == KINDS.index("secret"), named)
    features = _features("found", "before")
    one = one.select("row", "kind", "start", "end", "holds", label.cast("double").alias("label"), *[c.alias(f"f_{n}") for n, c in features.items()])
    one = stored(VectorAssembler(inputCols=[f"f_{n}" for n in features], outputCol="features").transform(one).drop(*[f"f_{n}" for n in features]), "candidates")

    pick = F.xxhash64("row", "start", "kind")
    sample = stored(one.where("label IS NOT NULL").orderBy(pick).limit(MAX_LABELLED).withColumn("test", F.pmod(pick, F.lit(4)) == 0), "labelled")
    sides = {(r["test"], r["label"]) for r in sample.select("test", "label").distinct().collect()}
    if not sides >= {(False, 0.0), (False, 1.0), (True, 1.0)}:
        return one.limit(0).select("row", F.array(F.struct("start", "kind", "end")).alias("extra"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, checkpointInterval=-1).fit(sample.where("NOT test"))
    chance = vector_to_array("probability")[1]

    best_first = Window.orderBy(F.desc("chance")).rangeBetween(Window.unboundedPreceding, 0)
    tested = trees.transform(sample.where("test")).select(chance.alias("chance"), "label")
    precise = tested.withColumn("precision", F.avg("label").over(best_first)).where(F.col("precision") >= PRECISION)
    threshold = precise.agg(F.min("chance")).first()[0]
    open_cases = one.where("NOT holds")
    chosen = trees.transform(open_cases).where(chance >= F.lit(2.0 if threshold is None else max(threshold, 0.5)))
    return chosen.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("extra"))


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of spans by start, then kind, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def private_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every row: ``doc_id``, the number of base spans of each kind, ``base`` and ``spans``.

    ``base`` lists the spans that the rules tell, ``spans`` these and the ones
    that the trees add, both as ``kind:start:end`` in code points with the end
    excluded.  A NULL or empty text has none.  ``text_sha256`` tells which text
    they belong to, also where ids are missing or repeated.
    """
    matches = stored(find_matches(docs), "matches")
    kept = F.filter("matches", lambda m: m["holds"])
    spans = F.transform(kept, lambda m: F.struct(m["start"].alias("start"), m["kind"].alias("kind"), m["end"].alias("end")))
    base = matches.select("row", "doc_id", "text_sha256", spans.alias("base"))
    found = base.join(learned_spans(matches), "row", "left")
    number = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    every = F.when(F.col("extra").isNull(), F.col("base")).otherwise(F.concat("base", "extra"))
    counts = [number(i).alias(f"n_{kind}") for i, kind in enumerate(RULED)]
    return found.select("doc_id", *counts, _listed(F.col("base")).alias("base"), _listed(every).alias("spans"), "text_sha256")


def redact(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``doc_id, text`` of each row, with every character of the ``spans`` that `private_spans` found replaced by ``*``.

    Spans are looked up by the text itself, so rows without an id or under a
    repeated one are covered as well.
    """
    cut = F.transform(F.filter(F.split("spans", ","), lambda s: s != ""), lambda s: F.split(s, ":"))

    def cover(text: Column, s: Column) -> Column:
        start, end = F.get(s, 1).cast("int"), F.get(s, 2).cast("int")
        return F.overlay(text, F.repeat(F.lit("*"), end - start), start + 1)

    spans = found.select("text_sha256", "spans").dropDuplicates(["text_sha256"])
    both = text_rows(docs).withColumn("text_sha256", F.sha2("text", 256)).join(spans, "text_sha256", "left")
    return both.select("doc_id", F.coalesce(F.aggregate(cut, F.col("text"), cover), "text").alias("text"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in ``documents``: counts by kind, a digest of the base spans, and all spans."""
    found = private_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")

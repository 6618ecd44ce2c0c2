"""Personal data found by rules and by boosted trees over looser candidates.

Strict patterns with checks (number ranges, check digits) find the spans that
are certain. Looser generators propose many more, overlapping ones, such as
phone numbers without a country code, and secrets. What speaks for a candidate
is a rule or a word before it ("phone", "token"); what speaks against it is a
word that names something else ("invoice"), a date, a failed check digit, or a
certain span of another kind. Boosted trees learn from these candidates which
formats and surroundings are typical, without seeing the words or signs that
decided. They then judge all, also those that nothing speaks for or against.
Each kind's threshold is set where held-out candidates above it are right often
enough. The rules' own spans always stay.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.llm.tables import read_table, stored

#: Kinds in the order in which spans of equal start are listed.
KINDS = ["email", "ip", "card", "phone", "secret"]
#: Loops are possessive and runs are entered at their start, so that long runs
#: take linear time; what matches is the same.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Anything that might be of a kind.
GENERATORS = {
    "email": r"(?:(?<![^\s@<>,;])|\G)[^\s@<>,;]++@[^\s@<>,;]++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:[.:][0-9]++){3,}+",
    "card": r"[0-9](?:[\x20./-]?[0-9]){11,}+",
    "phone": r"(?:\+|\b00|\()?[0-9][\x20()./0-9-]{7,24}[0-9]",
    "secret": r"(?:(?<![A-Za-z0-9+/_-])|\G)(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{16,}+",
}
#: Words that tell what follows them.
NAMES = {
    "email": "e-?mail|mail|contact|write to",
    "ip": "ip|host|server|client|address",
    "card": "card|visa|mastercard|amex",
    "phone": "phone|telephone|tel|mobile|cell|fax|call|ring|text|whatsapp",
    "secret": "token|secret|password|passwd|pwd|api[ _-]?key|access[ _-]?key|credentials?|bearer",
}
OTHER_NAMES = "order|invoice|isbn|issn|version|account|ticket|article|part|serial|tracking|reference|ref|case|page|commit|sha|id"
#: A name counts if at most this many characters stand between it and the candidate.
NAME_GAP = 12
#: The trees are fitted on at most this many candidates, drawn evenly.
TRAINING_CANDIDATES = 20000
TREES, DEPTH = 10, 4
#: Share of held-out candidates above a kind's threshold that something must speak for.
PRECISION = 0.9
_STEPS = 50
_CHUNK = 256
_BEFORE = 32
_DATE = r"(?:^|[^0-9])(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?:[^0-9]|$)"


def _matches(text: Column, pattern: str, keep) -> Column:
    """Start, end and text of each match, leftmost first, as an array; offsets count code points."""
    def located(steps: Column) -> Column:
        length = lambda s: F.char_length(s["gap"]) + F.char_length(s["value"])
        chunk = lambda c: F.aggregate(
            F.slice(steps, c + 1, _CHUNK),
            F.struct(F.aggregate(F.slice(steps, F.lit(1), c), F.lit(0), lambda n, s: n + length(s)).alias("at"),
                     F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)").alias("spans")),
            lambda found, s: F.struct(
                (found["at"] + length(s)).alias("at"),
                F.concat(found["spans"], F.array(F.struct(
                    (found["at"] + F.char_length(s["gap"])).alias("start"), (found["at"] + length(s)).alias("end"),
                    s["value"].alias("value")))).alias("spans")),
            lambda found: found["spans"])
        return F.flatten(F.transform(F.sequence(F.lit(0), F.size(steps) - 1, F.lit(_CHUNK)), chunk))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, value: F.struct(gap.alias("gap"), F.coalesce(value, F.lit("")).alias("value")))
    spans = F.filter(let(steps, located), lambda s: (F.char_length(s["value"]) > 0) & keep(s["value"]))
    return F.when(text.rlike(pattern), spans).otherwise(F.expr("cast(array() as array<struct<start:int,end:int,value:string>>)"))


def passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of those before it."""
    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, -at, F.lit(1)).cast("int")
        twice = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(at % 2 == 0, twice).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.char_length(digits)), F.lit(0), add) % 10 == 0


def _holds(kind: str, value: Column) -> Column:
    """The check that a match of a kind's rule must pass."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)(?:\.|$)){4}$")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & passes_luhn(digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def _of_kind(text: Column, pattern: str, kind: str, strict: bool) -> Column:
    found = _matches(text, pattern, lambda v: _holds(kind, v) if strict else F.lit(True))
    return F.transform(found, lambda s: F.struct(
        s["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), s["end"].alias("end"), s["value"].alias("value")))


def _spans(text: Column, patterns: dict[str, str], strict: bool) -> Column:
    return F.array_sort(F.concat(*[_of_kind(text, patterns[kind], kind, strict) for kind in patterns]))


def _features(span: Column, before: Column, after: Column) -> dict[str, Column]:
    """What a candidate looks like, and what stands next to it."""
    value = span["value"]
    count = lambda pattern: F.char_length(F.regexp_replace(value, pattern, "")).cast("double")
    size = F.char_length(value)
    return {
        "is_kind": span["kind"].cast("double"), "size": size.cast("double"), "digits": count("[^0-9]"),
        "letters": count(r"[^\p{L}]"), "capitals": count("[^A-Z]"), "past_f": count("[^g-zG-Z]"), "dots": count(r"[^.]"),
        "gaps": count(r"[^\x20/-]"), "brackets": count("[^()]"), "ends_plain": value.rlike(r"[\p{L}0-9]$").cast("double"),
        "after_blank": (before.rlike(r"\s$") | (before == "")).cast("double"), "after_sign": before.rlike(r"[=:\"'#/]\s?$").cast("double"),
        "before_blank": (after.rlike(r"^\s") | (after == "")).cast("double"), "before_letter": after.rlike(r"^[\p{L}0-9_]").cast("double"),
    }


def _evidence(span: Column, before: Column, base: Column) -> Column:
    """1 if something speaks for a candidate, 0 if something speaks against it, else null."""
    meets = lambda same: F.exists(base, lambda b: ((b["kind"] == span["kind"]) == F.lit(same)) & (b["start"] < span["end"]) & (span["start"] < b["end"]))
    named = lambda names: before.rlike(rf"(?i)(?<!\p{{L}})(?:{names})(?!\p{{L}})[^\r\n]{{0,{NAME_GAP}}}$")
    is_kind = lambda kind: span["kind"] == KINDS.index(kind)
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    fails = (is_kind("card") & ~_holds("card", span["value"])) | (is_kind("ip") & ~_holds("ip", span["value"])) | (
        is_kind("phone") & (span["value"].rlike(_DATE) | ~digits.rlike("^0{0,2}[1-9][0-9]{6,14}$")))
    own_name = F.lit(False)
    for kind, names in NAMES.items():
        own_name = own_name | (is_kind(kind) & named(names))
    # Nothing but its name tells a secret from other codes.
    return F.when(meets(True), 1.0).when(meets(False) | fails, 0.0).when(own_name, 1.0).when(
        named(OTHER_NAMES) | is_kind("secret"), 0.0)


def _added(rows: DataFrame, seed: int) -> DataFrame:
    """(row, spans) that the trees add to those of the rules."""
    certain = lambda c: F.exists("base", lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"]))
    named = _features(F.col("c.span"), F.col("c.before"), F.col("c.after"))
    spread = rows.select("row", "base", F.explode("candidates").alias("c")).withColumn(
        "label", _evidence(F.col("c.span"), F.col("c.before"), F.col("base"))).withColumn(
        "certain", certain(F.col("c.span"))).withColumns(named).withColumn(
        "draw", F.pmod(F.xxhash64(F.lit(seed), "row", F.col("c.span.start")), F.lit(1 << 30)))
    candidates = stored(VectorAssembler(inputCols=list(named), outputCol="features").transform(spread).select(
        "row", F.struct("c.span.start", "c.span.kind", "c.span.end").alias("span"), "label", "certain", "draw", "features"), "candidates")
    training = candidates.where("label is not null and draw % 2 = 0").orderBy("draw", "row", "span").limit(TRAINING_CANDIDATES)
    nothing = candidates.select("row", F.array("span").alias("added")).limit(0)
    if training.select("label").distinct().count() < 2:
        return nothing
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, seed=seed).fit(training)
    scored = stored(trees.transform(candidates).select(
        "row", "span", "label", "certain", "draw", F.floor(vector_to_array("probability")[1] * _STEPS).alias("step")), "scored-candidates")
    # From the top score down, a kind's threshold is the last step above which enough are confirmed.
    tally = scored.where("label is not null and draw % 2 = 1").groupBy("span.kind", "step").agg(
        F.sum("label").alias("right"), F.count("*").alias("all"))
    limits: dict[int, int] = {}
    right, total = dict.fromkeys(range(len(KINDS)), 0.0), dict.fromkeys(range(len(KINDS)), 0)
    for kind, step, hits, count in sorted(tally.collect(), key=lambda r: -r["step"]):
        right[kind], total[kind] = right[kind] + hits, total[kind] + count
        if right[kind] >= PRECISION * total[kind]:
            limits[kind] = step
    if not limits:
        return nothing
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
    unopposed = (F.col("label") == 1) | (F.col("label").isNull()) | (F.col("span.kind") == KINDS.index("secret"))
    return scored.where(~F.col("certain") & unopposed & (F.col("step") >= limit[F.col("span.kind")])).groupBy("row").agg(
        F.collect_list("span").alias("added"))


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 11) -> DataFrame:
    """Spans of personal data in each text.

    Returns one row per input row: the id, ``base`` (spans found by rule) and
    ``spans`` (those and the ones that the trees add), each an array of
    ``start``, ``kind`` (its place in KINDS) and ``end`` in order. Offsets
    count code points and the end is exclusive. A null text has no spans.
    Nothing is added where no candidate has anything for it, or none anything against it.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    around = lambda t, s: F.struct(
        s.alias("span"), F.substring(t, F.greatest(s["start"] - _BEFORE + 1, F.lit(1)), F.least(s["start"], F.lit(_BEFORE))).alias("before"),
        F.substring(t, s["end"] + 1, F.lit(3)).alias("after"))
    rows = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col), _spans(text, RULES, True).alias("base"),
        let(text, lambda t: F.transform(_spans(t, GENERATORS, False), lambda s: around(t, s))).alias("candidates")), "rule-spans")
    plain = F.transform("base", lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))
    return rows.join(_added(rows, seed), "row", "left").withColumn("base", plain).select(
        id_col, "base", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "added"))).alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts by kind of what the rules find in each document, and all spans as text and as a number."""
    listed = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda k: F.size(F.filter("base", lambda s: s["kind"] == k)).cast("long")
    return personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(RULES)], F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"), F.size("spans").cast("long").alias("n_spans"))

"""Licence scan by canonical digests.

Two copies of a licence differ in case, punctuation, line breaks, copyright
lines and spelling. All of these are normalised away, and the digest of what
is left is joined with the digests of known licences. Only entire texts match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedflat.functions.expr import let
from feedflat.llm.licence_texts import LAST_TERMS, LICENCES, OTHER_TITLES
from feedflat.llm.tables import read_table

#: Words after "copyright" in a sentence of a licence; anything else after it names a holder.
_SENTENCE = (r"[\s\"”']*(?:notices?|holders?|owners?|laws?|licen[sc]es?|interests?|permission|treaty|and|or|on|in|of|the|is|as|to|for"
             r"|statement|status|disclaimer|also|like|means|protection)\b")
#: Where a notice starts, on a new line or not.
NOTICE_START = rf"(?i)(?:(?:\(c\)|©)\s*copyright\b|copyright\b(?:\s*(?:\(c\)|©))?|\(c\)(?=\s*[0-9]{{4}})|©)(?!{_SENTENCE})"
#: What ends one: a blank line, or a licence that goes on, whether on a new line or not.
NOTICE_END = (r"(?i)\n\s*\n|\b(?:permission\s+is\s+(?:hereby\s+)?granted|permission\s+to\s+use|redistribution\s+and\s+use|this\s+software\s+is"
              r"|everyone\s+is\s+permitted|licensed\s+under\s+the|this\s+(?:program|library)\s+is\s+free|terms\s+and\s+conditions|\w+(?:\s+program)?\s+comes\s+with\s+absolutely)\b")
#: All that a notice is made of: placeholders, addresses, years, names, and the words between names.
NOTICE_PARTS = (r"[<\[{][^\s<>\[\]{}]+(?:\s+[^\s<>\[\]{}]+){0,3}[>\]}]|\S+@\S+|\bhttps?://\S+|\b[\w-]+(?:\.[\w-]+)+(?:/\S*)?|\b[0-9]\w*(?:\s+to\b)?"
                r"|[\p{Ll}\p{N}'’.&+-]*\p{Lu}[\p{L}\p{N}'’.&+-]*"
                r"|\b(?:copyright|and|of|the|by|its|their|other|others|contributors?|authors?|holders?|team|project|present|et|al|inc|ltd|llc"
                r"|gmbh|corp|co|portions|a|de|da|del|della|der|den|di|du|la|le|van|von|zu|y|e)\b")
#: Words that no notice holds: they tell what may be done.
CONDITION = (r"(?i)\b(?:you|your|must|shall|may|can|cannot|not|no|non|only|use[ds]?|is|are|be|have|has|pay|except|without|unless|prohibited|restricted"
             r"|forbidden|(?:non)?commercial(?:ly)?|subject|this|any)\b")
#: A phrase that often follows a notice, and addresses that a licence's publisher had over the years.
RESERVED = r"(?i)\ball\s+rights\s+reserved\b\.?"
LEFT_OUT = r"\b(?:51 franklin|59 temple|675 mass|31 milk)\b.{0,60}?\busa\b"
_START, _END = "\x01", "\x02"
#: Spellings that mean the same in a licence: the one on the left becomes the one on the right.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "analyse": "analyze", "artefact": "artifact",
    "authorisation": "authorization", "authorised": "authorized", "calibre": "caliber", "cancelled": "canceled",
    "capitalisations": "capitalizations", "catalogue": "catalog", "categorise": "categorize", "centre": "center",
    "emphasised": "emphasized", "favour": "favor", "favourite": "favorite", "fulfil": "fulfill", "fulfilment": "fulfillment",
    "https": "http", "initialise": "initialize", "judgement": "judgment", "labelling": "labeling", "labour": "labor",
    "licence": "license", "licences": "licenses", "maximise": "maximize", "modelled": "modeled", "modelling": "modeling",
    "offence": "offense", "optimise": "optimize", "organisation": "organization", "organise": "organize",
    "practise": "practice", "programme": "program", "realise": "realize", "recognise": "recognize",
    "signalling": "signaling", "utilisation": "utilization", "whilst": "while", "wilful": "willful",
}
#: The same for words written apart.
PHRASES = {
    "copyright owner": "copyright holder", "non commercial": "noncommercial", "per cent": "percent",
    "sub license": "sublicense", "sub licence": "sublicense", "non infringement": "noninfringement",
}


def _is_notice(part: Column) -> Column:
    """Whether a text that starts as a notice does holds nothing else; names may be in lower case behind a year."""
    rest = F.regexp_replace(part, NOTICE_PARTS, "")
    lower = part.rlike(rf"\A{_START}copyright[\s:,]*[0-9]") & ~part.rlike(r"\p{Lu}")
    return part.rlike(r"[\p{Lu}\p{N}<]") & ~part.rlike(CONDITION) & (lower | ~rest.rlike(r"[\p{L}\p{N}]"))


def without_notices(text: Column) -> Column:
    """A text without its copyright notices, however many. What is more than a notice stays."""
    marked = F.regexp_replace(F.translate(text, _START + _END, "  "), RESERVED, " ")
    marked = F.regexp_replace(F.regexp_replace(marked, NOTICE_END, f"{_END}$0"), NOTICE_START, f"{_START}copyright ")

    def rest(part: Column) -> Column:
        # A notice may also end with its line.
        line = F.substring_index(part, "\n", 1)
        return (F.when(~part.startswith(_START), part).when(_is_notice(part), "")
                .when(_is_notice(line), F.substring(part, F.length(line) + 1, F.length(part))).otherwise(part))

    return F.array_join(F.transform(F.split(marked, f"(?=[{_START}{_END}])"), rest), " ")


def canonical(text: Column) -> Column:
    """A text reduced to its words, lower-cased and spelled alike; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"\r\n?", "\n")
    signed = let(plain, lambda t: F.when(t.rlike("(?i)copyright|©|\\(c\\)|all\\s+rights"), without_notices(t)).otherwise(t))
    words = F.trim(F.regexp_replace(F.lower(signed), r"[^\p{L}\p{N}]+", " "))
    to = F.create_map(*[F.lit(x) for pair in SPELLINGS.items() for x in pair])

    def respelled(found: Column) -> Column:
        for apart, together in PHRASES.items():
            found = F.regexp_replace(found, rf"\b{apart}(?=s?\b)", together)
        return F.array_join(F.transform(F.split(found, " "), lambda w: F.coalesce(to[w], w)), " ")

    variants = r"\b(?:" + "|".join([*SPELLINGS, *(p + "s?" for p in PHRASES)]) + r")\b"
    return let(let(words, lambda w: F.when(w.rlike(LEFT_OUT), F.trim(F.regexp_replace(F.regexp_replace(w, LEFT_OUT, ""), " +", " "))).otherwise(w)),
               lambda w: F.when(w.rlike(variants), respelled(w)).otherwise(w))


def known_licences(spark: SparkSession, licences: dict[str, str] = LICENCES) -> DataFrame:
    """(``licence_id``, ``digest``) of each licence, with its title and without, and with what follows its terms
    and without; one row for each text."""
    texts = []
    for name, entire in licences.items():
        terms = [entire.partition(last)[0] for last in LAST_TERMS if last in entire]
        for full in (entire, *terms, *(t + LAST_TERMS[0] for t in terms)):
            untitled = full.partition("\n\n")[2] or full
            texts += [(name, full), (name, untitled), *((name, f"{title}\n{untitled}") for title in OTHER_TITLES.get(name, []))]
    return (spark.createDataFrame(texts, "licence_id string, text string")
            .groupBy(F.sha2(canonical(F.col("text")), 256).alias("digest")).agg(F.min("licence_id").alias("licence_id")))


def licence_scan(docs: DataFrame, licences: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents are, as a whole, a known licence.

    Returns one row per input row: the id, the canonical text's ``digest``,
    and ``licence_id``, null where no licence has that digest. Null and empty
    texts are no licence. Other columns are ignored.
    """
    own = docs.select(F.col(id_col), F.sha2(canonical(F.col(text_col)), 256).alias("digest"))
    return own.join(licences.select("digest", "licence_id"), "digest", "left").select(id_col, "digest", "licence_id")


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence that each document consists of, if any."""
    return licence_scan(read_table(spark, tables_dir, "documents"), known_licences(spark))

"""Quality rules for text, evaluated once and judged later.

The ledger holds every measurement and one failure bit per rule.  A policy is a set of
rules; applying it, or asking what it would do without one of its rules, only reads bits.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncwright.llm.tables import read_table

_SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Each rule's failure, in bit order.  New rules go to the end, so that stored bits keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "odd_word_length": "word_chars > 25 * n_words or word_chars < 2 * n_words",
}
BASE = ("few_words", "repeated_words")
#: Versions of the rule sets.  A published version never changes.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "1": (*BASE, "many_symbols", "repeated_lines", "odd_word_length"),
}


def mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with value computed only once."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of WINDOW words that the array holds twice or more."""
    def covered(marked: Column) -> Column:
        starts = F.filter(marked, lambda at: at.isNotNull())
        return _with(F.array_sort(starts), lambda s: F.aggregate(
            s, F.struct(F.lit(0).alias("total"), F.lit(-WINDOW).alias("last")),
            lambda seen, at: F.struct((seen["total"] + F.least(F.lit(WINDOW), at - seen["last"])).alias("total"), at.alias("last")),
            lambda seen: seen["total"]))

    def neighbours(pairs: Column) -> Column:
        # Equal hashes are neighbours after sorting; keep the positions of those that have an equal.
        return covered(F.transform(pairs, lambda p, k: F.when(
            (p["hash"] == F.get(pairs, k - 1)["hash"]) | (p["hash"] == F.get(pairs, k + 1)["hash"]), p["at"])))

    def count(windows: Column) -> Column:
        pairs = F.transform(windows, lambda h, k: F.struct(h.alias("hash"), k.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(
            _with(F.sort_array(pairs), neighbours))

    hashes = F.transform(words, lambda word: F.xxhash64(word))
    windows = _with(hashes, lambda h: F.transform(
        F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda at: F.xxhash64(F.slice(h, at, WINDOW))))
    return F.when(F.size(words) <= WINDOW, 0).otherwise(_with(windows, count))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """docs with the measurements n_words, word_chars, n_symbols, n_lines, n_dup_lines and
    n_repeat_words (all long), and `failures`, which has bit k set if rule k fails.

    A null text counts as empty, so it fails few_words only.  Existing columns with these
    names are replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    words = F.filter(F.split(whole, _SPACE), lambda w: w != "")
    lines = F.transform(F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")), lambda line: F.xxhash64(line))
    kept = [c for c in docs.columns if c not in _MEASURES and c != "failures"]
    split = docs.select(*kept, whole.alias("_whole"), words.alias("_words"), lines.alias("_lines"))
    measured = split.select(
        *kept,
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_whole", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).cast("long").alias("n_repeat_words"),
    )
    bits = [F.when(F.expr(failure), F.lit(1 << k)).otherwise(F.lit(0)) for k, failure in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


_MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(policy))) == 0


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: rows that fail it (`failed`) and rows that only it rejects
    (`rescued`: they would pass without it).

    Rows are first counted per combination of failure bits, of which there are few.
    """
    failed = F.col("failures").bitwiseAND(F.lit(mask(policy)))
    combined = rows.groupBy(failed.alias("bits")).count()
    rules = F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
        for k, rule in enumerate(RULES) if rule in POLICIES[policy]]))
    return combined.select("bits", "count", rules.alias("r")).groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rescued"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failure bits and verdict of every document."""
    rows = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("1").alias("kept"), "failures")

"""Full copies that leave out the rows a target would reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.checks import enum_checks, rule_checks
from ..operators.graph import below_marked
from ..sources import store
from ..sources.ledger import Ledger
from .sync import TableJob


def _broken_rules(rows: DataFrame, target: list[dict], labels: dict[str, list[str]]) -> Column:
    """The names of the column rules that a row breaks, with nulls for those it keeps."""
    found = [F.when(broken, rule) for _, rule, broken in rule_checks(rows, target)]
    found += [F.when(broken, "enum") for _, broken in enum_checks(rows, target, labels)]
    return F.array(F.lit(None).cast("string"), *found)


def _bad_parents(rows: DataFrame, link: str, members: DataFrame) -> DataFrame:
    """The linked values that no accepted member has, and why: link, link_reason.

    Values are made distinct first, so that a member many rows link to is looked up once.
    """
    values = rows.where(F.col(link).isNotNull()).select(link).distinct()
    known = members.select(F.col("node").alias(link), F.col("found").alias("rejected"))
    reason = F.when(F.col("rejected").isNull(), "missing_parent").when(F.col("rejected"), "rejected_parent")
    return values.join(known, link, "left").select(link, reason.alias("link_reason")).where("link_reason IS NOT NULL")


def checked_copy(spark: SparkSession, members: TableJob, children: TableJob, links: tuple[str, str],
                 rules: dict[str, list[dict]], labels: dict[str, list[str]], ledger: Ledger, review_dir: str) -> DataFrame:
    """Replace two target tables with the source rows they accept, and keep the others for review.

    ``links`` names the column of the members that refers to another member, and that of the
    child table.  ``rules`` holds the target's columns by table and ``labels`` its enum labels.
    A row is rejected if it breaks a column rule (not_null, max_length, numeric_precision or
    enum), if its member does not exist (missing_parent), or if that member is rejected
    (rejected_parent).  Both tables are replaced, or neither.  Rejected rows go to
    ``review_dir/<table>`` with all their columns and ``reasons``.  Returns table_name,
    row_key and reasons.
    """
    jobs = {job.spec.name: (job, link) for job, link in zip((members, children), links, strict=True)}
    attempts = {name: ledger.start(name, "full_migration") for name in jobs}
    try:
        key = members.spec.key[0]
        source = {name: store.read_table(spark, job.source_path, job.spec.schema) for name, (job, _) in jobs.items()}
        rows = source[members.spec.name]
        broken = F.size(F.array_compact(_broken_rules(rows, rules[members.spec.name], labels))) > 0
        nodes = rows.select(F.col(key).alias("node"), F.col(links[0]).alias("parent"), broken.alias("broken"))
        known = nodes.select(F.col("node").alias("parent"), F.lit(True).alias("known")).distinct()
        parents = nodes.where("parent IS NOT NULL").select("parent").distinct().join(known, "parent", "left_anti")
        lost = nodes.join(parents.withColumn("lost", F.lit(True)), "parent", "left")
        state = below_marked(lost.select("node", "parent", (F.col("broken") | F.col("lost").isNotNull()).alias("marked")))
        accepted = []
        for name, (job, link) in jobs.items():
            rows = source[name]
            reasons = F.array_union(_broken_rules(rows, rules[name], labels), F.array("link_reason"))
            checked = (rows.join(_bad_parents(rows, link, state), link, "left")
                       .select(*rows.columns, F.array_sort(F.array_compact(reasons)).alias("reasons")))
            store.overwrite(checked.where(F.size("reasons") > 0), f"{review_dir.rstrip('/')}/{name}")
            store.ensure_namespace(spark, job.target_path.rstrip("/").rsplit("/", 1)[0])
            accepted.append((checked.where(F.size("reasons") == 0).drop("reasons"), job.target_path))
        written = store.overwrite_all(accepted)
    except Exception as exc:
        for attempt in attempts.values():
            ledger.finish(attempt, 0, False, f"{type(exc).__name__}: {exc}")
        raise
    for attempt, count in zip(attempts.values(), written, strict=True):
        ledger.finish(attempt, count, True)
    kept = [store.read_table(spark, f"{review_dir.rstrip('/')}/{name}").select(
        F.lit(name).alias("table_name"), F.col(job.spec.key[0]).alias("row_key"), "reasons") for name, (job, _) in jobs.items()]
    return kept[0].unionByName(kept[1])

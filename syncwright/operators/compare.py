"""Structural comparison of a source and a target catalog.

Tables match by exact, case-sensitive name; columns, indexes and foreign-key
constraints match by exact name within a table.  Both sides sit in one catalog
table, so each is grouped by name once and scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.catalog import BASE_TABLE, base_tables


def _on(side: str) -> Column:
    return F.col("side") == side


def tables_by_side(tables: DataFrame) -> DataFrame:
    """Every base table name with the sides that have it and its live rows there (null as 0)."""
    def rows(side: str) -> Column:
        return F.coalesce(F.max(F.when(_on(side), F.col("live_rows"))), F.lit(0)).cast("bigint")

    return (base_tables(tables).where(F.col("side").isin("source", "target"))
            .groupBy("table_name")
            .agg(F.bool_or(_on("source")).alias("in_source"), F.bool_or(_on("target")).alias("in_dest"),
                 rows("source").alias("source_rows"), rows("target").alias("dest_rows")))


def _presence() -> Column:
    return (F.when(F.col("in_source") & F.col("in_dest"), "both")
            .when(F.col("in_source"), "source_only").otherwise("dest_only"))


def table_set_diff(tables: DataFrame) -> DataFrame:
    """Presence of every base table name: 'source_only', 'dest_only' or 'both'."""
    return tables_by_side(tables).select("table_name", _presence().alias("presence"))


def shared_tables(tables: DataFrame) -> DataFrame:
    """Base tables on both sides with their live row counts (null as 0)."""
    return (tables_by_side(tables).where(F.col("in_source") & F.col("in_dest"))
            .select("table_name", "source_rows", "dest_rows"))


def _side_columns(columns: DataFrame, side: str) -> DataFrame:
    return (columns.where(F.col("side") == side)
            .select("table_name", "column_name", "data_type", "is_nullable").distinct())


def column_diff(tables: DataFrame, columns: DataFrame) -> DataFrame:
    """Column differences of tables present on both sides.

    'missing_in_dest', 'missing_in_source', 'type_mismatch' (data_type text;
    length or precision changes alone do not count) and 'nullable_mismatch'.
    """
    names = shared_tables(tables).select("table_name")
    s = _side_columns(columns, "source").join(names, "table_name", "left_semi").select(
        "table_name", "column_name", F.col("data_type").alias("s_type"),
        F.col("is_nullable").alias("s_null"), F.lit(True).alias("_s"))
    t = _side_columns(columns, "target").join(names, "table_name", "left_semi").select(
        "table_name", "column_name", F.col("data_type").alias("t_type"),
        F.col("is_nullable").alias("t_null"), F.lit(True).alias("_t"))
    j = s.join(t, ["table_name", "column_name"], "full_outer")
    both = F.col("_s") & F.col("_t")
    diffs = F.array_compact(F.array(
        F.when(F.col("_t").isNull(), F.struct(F.lit("missing_in_dest").alias("difference"),
                                               F.lit(None).cast("string").alias("source_value"),
                                               F.lit(None).cast("string").alias("dest_value"))),
        F.when(F.col("_s").isNull(), F.struct(F.lit("missing_in_source").alias("difference"),
                                               F.lit(None).cast("string").alias("source_value"),
                                               F.lit(None).cast("string").alias("dest_value"))),
        F.when(both & ~F.col("s_type").eqNullSafe(F.col("t_type")),
               F.struct(F.lit("type_mismatch").alias("difference"),
                        F.col("s_type").alias("source_value"), F.col("t_type").alias("dest_value"))),
        F.when(both & ~F.col("s_null").eqNullSafe(F.col("t_null")),
               F.struct(F.lit("nullable_mismatch").alias("difference"),
                        F.col("s_null").alias("source_value"), F.col("t_null").alias("dest_value"))),
    ))
    return (j.select("table_name", "column_name", F.explode(diffs).alias("d"))
            .select("table_name", "column_name", "d.difference", "d.source_value", "d.dest_value"))


def missing_indexes(tables: DataFrame, indexes: DataFrame) -> DataFrame:
    """Source index names (primary-key indexes excluded) the same target table lacks."""
    names = shared_tables(tables).select("table_name")
    s = (indexes.where((F.col("side") == "source") & ~F.col("indexname").endswith("_pkey"))
         .select("table_name", "indexname").distinct().join(names, "table_name", "left_semi"))
    t = indexes.where(F.col("side") == "target").select("table_name", "indexname").distinct()
    return s.join(t, ["table_name", "indexname"], "left_anti")


def missing_foreign_keys(tables: DataFrame, fkeys: DataFrame) -> DataFrame:
    """Source foreign-key constraint names the same target table lacks."""
    names = shared_tables(tables).select("table_name")
    s = (fkeys.where(F.col("side") == "source").select("table_name", "constraint_name")
         .distinct().join(names, "table_name", "left_semi"))
    t = fkeys.where(F.col("side") == "target").select("table_name", "constraint_name").distinct()
    return s.join(t, ["table_name", "constraint_name"], "left_anti")


def enum_diff(enums: DataFrame) -> DataFrame:
    """Enums on one side only, or with labels missing or extra in the target.

    Labels compare exactly; order alone is no difference.
    """
    def labels(side: str) -> Column:
        found = F.array_distinct(F.flatten(F.collect_list(F.when(_on(side), F.col("enum_values")))))
        return F.when(F.bool_or(_on(side)), found)

    j = (enums.where(F.col("side").isin("source", "target")).groupBy("enum_name")
         .agg(labels("source").alias("s_labels"), labels("target").alias("t_labels")))
    empty = F.array().cast("array<string>")
    both = F.col("s_labels").isNotNull() & F.col("t_labels").isNotNull()
    missing = F.when(both, F.array_sort(F.array_except("s_labels", "t_labels"))).otherwise(empty)
    extra = F.when(both, F.array_sort(F.array_except("t_labels", "s_labels"))).otherwise(empty)
    status = (F.when(F.col("t_labels").isNull(), "source_only")
              .when(F.col("s_labels").isNull(), "dest_only")
              .when((F.size(missing) > 0) | (F.size(extra) > 0), "labels_differ"))
    return (j.select("enum_name", status.alias("status"), missing.alias("missing_labels"),
                     extra.alias("extra_labels"))
            .where(F.col("status").isNotNull()))


def schema_differences(columns: DataFrame, indexes: DataFrame, fkeys: DataFrame) -> DataFrame:
    """Names of the tables whose columns, indexes or foreign keys differ between the sides.

    A table on one side only counts as different.  Columns, indexes and constraints
    are stacked and grouped by name; a column differs when the two sides' types and
    nullability are not all the same.
    """
    def named(catalog: DataFrame, kind: str, name: str, data_type: Column, nullable: Column) -> DataFrame:
        return (catalog.where(F.col("side").isin("source", "target"))
                .select("table_name", "side", F.lit(kind).alias("kind"), F.col(name).alias("name"),
                        F.struct(data_type.alias("type"), nullable.alias("nullable")).alias("form")))

    no_form = F.lit(None).cast("string")
    stacked = (named(columns, "column", "column_name", F.col("data_type"), F.col("is_nullable"))
               .unionByName(named(indexes.where(~F.col("indexname").endswith("_pkey")),
                                  "index", "indexname", no_form, no_form))
               .unionByName(named(fkeys, "fkey", "constraint_name", no_form, no_form)))
    names = stacked.groupBy("table_name", "kind", "name").agg(
        F.bool_or(_on("source")).alias("s"), F.bool_or(_on("target")).alias("t"),
        F.min("form").alias("low"), F.max("form").alias("high"))
    # Names match by equality, so a name that is null has no partner.
    matched = F.col("s") & F.col("t") & F.col("name").isNotNull()
    differs = (F.when(F.col("kind") == "column", ~matched | ~F.col("low").eqNullSafe(F.col("high")))
               .otherwise(F.col("s") & ~matched))
    return names.where(differs).select("table_name").distinct()


def _verdicts(tables: DataFrame, columns: DataFrame, indexes: DataFrame, fkeys: DataFrame,
              include_row_counts: bool) -> DataFrame:
    """``tables_by_side`` with the verdict of every shared table (null for others)."""
    differing = schema_differences(columns, indexes, fkeys).withColumn("_schema", F.lit(True))
    counts_differ = F.lit(include_row_counts) & (F.col("source_rows") != F.col("dest_rows"))
    verdict = (F.when(F.col("_schema").isNotNull(), "schema_diff")
               .when(counts_differ, "row_count_diff").otherwise("identical"))
    return (tables_by_side(tables).join(differing, "table_name", "left")
            .withColumn("status", F.when(F.col("in_source") & F.col("in_dest"), verdict)))


def table_status(tables: DataFrame, columns: DataFrame, indexes: DataFrame, fkeys: DataFrame,
                 include_row_counts: bool = True) -> DataFrame:
    """Verdict per shared table: 'schema_diff', 'row_count_diff' or 'identical'."""
    return (_verdicts(tables, columns, indexes, fkeys, include_row_counts)
            .where(F.col("status").isNotNull())
            .select("table_name", "status", "source_rows", "dest_rows"))


def compare_summary(tables: DataFrame, columns: DataFrame, indexes: DataFrame,
                    fkeys: DataFrame, enums: DataFrame, include_row_counts: bool = True) -> DataFrame:
    """One row: counts per presence and verdict, differing enums, overall flag."""
    found = _verdicts(tables, columns, indexes, fkeys, include_row_counts).select(
        _presence().alias("presence"), "status")
    found = found.unionByName(enum_diff(enums).select(F.lit("enum").alias("presence"),
                                                      F.lit(None).cast("string").alias("status")))
    presence, status = F.col("presence"), F.col("status")
    agg = found.agg(
        F.count_if(presence == "source_only").alias("source_only_tables"),
        F.count_if(presence == "dest_only").alias("dest_only_tables"),
        F.count_if(presence == "both").alias("compared_tables"),
        F.count_if(status.isin("schema_diff", "row_count_diff")).alias("differing_tables"),
        F.count_if(status == "identical").alias("identical_tables"),
        F.count_if(presence == "enum").alias("differing_enums"))
    return agg.withColumn("has_differences", (F.col("source_only_tables") + F.col("dest_only_tables")
                                              + F.col("differing_tables")
                                              + F.col("differing_enums")) > 0)


def sync_state(tables: DataFrame) -> DataFrame:
    """Per base table on either side: reported counts and a sync status.

    First match wins: 'Synced' (equal and above 0), 'Not Migrated'
    (destination 0), 'Partial' (destination smaller), else 'More in Dest'.
    """
    j = tables_by_side(tables).select("table_name", "source_rows", "dest_rows")
    status = (F.when((F.col("source_rows") == F.col("dest_rows")) & (F.col("source_rows") > 0), "Synced")
              .when(F.col("dest_rows") == 0, "Not Migrated")
              .when(F.col("dest_rows") < F.col("source_rows"), "Partial")
              .otherwise("More in Dest"))
    return j.withColumn("status", status)



def declared_type(data_type: Column, udt_name: Column, length: Column, precision: Column, scale: Column) -> Column:
    """A column's type as it is declared, with its size: varchar length, numeric precision and scale."""
    sized = F.when(F.coalesce(scale, F.lit(0)) == 0, F.format_string("numeric(%d)", precision)).otherwise(
        F.format_string("numeric(%d,%d)", precision, scale))
    return (F.when(data_type == "USER-DEFINED", udt_name)
            .when((data_type == "character varying") & length.isNotNull(), F.format_string("character varying(%d)", length))
            .when((data_type == "numeric") & precision.isNotNull(), sized).otherwise(data_type))


def schema_upgrade_plan(tables: DataFrame, columns: DataFrame, indexes: DataFrame, enums: DataFrame) -> DataFrame:
    """The changes, in steps, that bring the target up to the source's declarations, sizes included.

    Types come first, then tables, columns and indexes.  Nothing is dropped.  Of columns
    with equal names in a table, the last one counts.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.where(F.col("side") == name)

    def change(df: DataFrame, step: int, name: str | Column, item: Column | None = None, current: Column | None = None,
               wanted: Column | None = None, of: str = "table_name") -> DataFrame:
        none = F.lit(None).cast("string")
        kind = F.lit(name) if isinstance(name, str) else name
        return df.select(F.lit(step).alias("step"), kind.alias("change"), F.col(of).alias("object_name"),
                         (none if item is None else item).alias("item_name"), (none if current is None else current).alias("current_value"),
                         (none if wanted is None else wanted).alias("wanted_value")).distinct()

    ours = side(enums, "source").select("enum_name", F.explode_outer("enum_values").alias("label"))
    theirs = side(enums, "target")
    labels = theirs.select("enum_name", F.explode("enum_values").alias("label"))
    base = tables.where(F.col("table_type") == BASE_TABLE).select("side", "table_name").distinct()
    source, target = side(base, "source").drop("side"), side(base, "target").drop("side")
    fresh = source.join(target, "table_name", "left_anti")
    form = F.struct(declared_type(*map(F.col, ("data_type", "udt_name", "character_maximum_length", "numeric_precision", "numeric_scale")))
                    .alias("type"), F.col("is_nullable").alias("nullable"))
    declared = columns.groupBy("side", "table_name", "column_name").agg(F.max_by(form, "ordinal").alias("form"))
    has = side(declared, "target").select("table_name", "column_name", F.col("form").alias("has"))
    shared = (side(declared, "source").join(source.join(target, "table_name", "left_semi"), "table_name", "left_semi")
              .join(has, ["table_name", "column_name"], "left"))
    item, new = F.col("column_name"), F.col("has").isNull()
    wanted = side(indexes, "source").where(~F.col("indexname").endswith("_pkey")).join(source, "table_name", "left_semi")
    parts = [
        change(ours.join(theirs, "enum_name", "left_anti"), 1, "create_type", of="enum_name"),
        change(ours.where("label is not null").join(theirs, "enum_name", "left_semi").join(labels, ["enum_name", "label"], "left_anti"),
               1, "add_label", F.col("label"), of="enum_name"),
        change(fresh, 2, "create_table"),
        change(shared.where(new), 3, "add_column", item, None, F.col("form.type")),
        change(shared.where(~new & (F.col("form.type") != F.col("has.type"))), 3, "change_type", item, F.col("has.type"), F.col("form.type")),
        change(shared.where(~new & (F.col("form.nullable") != F.col("has.nullable"))), 3, "change_nullability", item,
               F.col("has.nullable"), F.col("form.nullable")),
        change(wanted.join(side(indexes, "target"), ["table_name", "indexname"], "left_anti"), 4, "create_index", F.col("indexname")),
    ]
    return reduce(DataFrame.unionByName, parts)


# Reference SQL (DuckDB dialect) for the table-level comparisons.
_SIDES_SQL = """
s AS (SELECT table_name, coalesce(max(live_rows), 0) AS rows FROM catalog_tables
      WHERE side = 'source' AND table_type = 'BASE TABLE' AND table_name <> 'migration_runs'
      GROUP BY table_name),
t AS (SELECT table_name, coalesce(max(live_rows), 0) AS rows FROM catalog_tables
      WHERE side = 'target' AND table_type = 'BASE TABLE' AND table_name <> 'migration_runs'
      GROUP BY table_name)
"""

TABLE_SET_DIFF_SQL = f"""
WITH {_SIDES_SQL}
SELECT coalesce(s.table_name, t.table_name) AS table_name,
       CASE WHEN s.table_name IS NOT NULL AND t.table_name IS NOT NULL THEN 'both'
            WHEN s.table_name IS NOT NULL THEN 'source_only' ELSE 'dest_only' END AS presence
FROM s FULL OUTER JOIN t ON s.table_name = t.table_name
"""

SYNC_STATE_SQL = f"""
WITH {_SIDES_SQL},
j AS (SELECT coalesce(s.table_name, t.table_name) AS table_name,
             coalesce(s.rows, 0)::BIGINT AS source_rows, coalesce(t.rows, 0)::BIGINT AS dest_rows
      FROM s FULL OUTER JOIN t ON s.table_name = t.table_name)
SELECT *, CASE WHEN source_rows = dest_rows AND source_rows > 0 THEN 'Synced'
               WHEN dest_rows = 0 THEN 'Not Migrated'
               WHEN dest_rows < source_rows THEN 'Partial' ELSE 'More in Dest' END AS status
FROM j
"""

MISSING_INDEXES_SQL = f"""
WITH {_SIDES_SQL}
SELECT DISTINCT i.table_name, i.indexname FROM catalog_indexes i
WHERE i.side = 'source' AND NOT ends_with(i.indexname, '_pkey')
  AND i.table_name IN (SELECT table_name FROM s) AND i.table_name IN (SELECT table_name FROM t)
  AND NOT EXISTS (SELECT 1 FROM catalog_indexes x WHERE x.side = 'target'
                  AND x.table_name = i.table_name AND x.indexname = i.indexname)
"""

MISSING_FOREIGN_KEYS_SQL = f"""
WITH {_SIDES_SQL}
SELECT DISTINCT f.table_name, f.constraint_name FROM catalog_fkeys f
WHERE f.side = 'source'
  AND f.table_name IN (SELECT table_name FROM s) AND f.table_name IN (SELECT table_name FROM t)
  AND NOT EXISTS (SELECT 1 FROM catalog_fkeys x WHERE x.side = 'target'
                  AND x.table_name = f.table_name AND x.constraint_name = f.constraint_name)
"""

COLUMN_DIFF_SQL = f"""
WITH {_SIDES_SQL},
shared AS (SELECT table_name FROM s INTERSECT SELECT table_name FROM t),
sc AS (SELECT DISTINCT table_name, column_name, data_type, is_nullable FROM catalog_columns
       WHERE side = 'source' AND table_name IN (SELECT table_name FROM shared)),
tc AS (SELECT DISTINCT table_name, column_name, data_type, is_nullable FROM catalog_columns
       WHERE side = 'target' AND table_name IN (SELECT table_name FROM shared)),
j AS (SELECT coalesce(sc.table_name, tc.table_name) AS table_name,
             coalesce(sc.column_name, tc.column_name) AS column_name,
             sc.column_name IS NOT NULL AS in_s, tc.column_name IS NOT NULL AS in_t,
             sc.data_type AS s_type, tc.data_type AS t_type,
             sc.is_nullable AS s_null, tc.is_nullable AS t_null
      FROM sc FULL OUTER JOIN tc
        ON sc.table_name = tc.table_name AND sc.column_name = tc.column_name)
SELECT table_name, column_name, 'missing_in_dest' AS difference,
       NULL::VARCHAR AS source_value, NULL::VARCHAR AS dest_value FROM j WHERE NOT in_t
UNION ALL
SELECT table_name, column_name, 'missing_in_source', NULL, NULL FROM j WHERE NOT in_s
UNION ALL
SELECT table_name, column_name, 'type_mismatch', s_type, t_type FROM j
WHERE in_s AND in_t AND s_type IS DISTINCT FROM t_type
UNION ALL
SELECT table_name, column_name, 'nullable_mismatch', s_null, t_null FROM j
WHERE in_s AND in_t AND s_null IS DISTINCT FROM t_null
"""

TABLE_STATUS_SQL = f"""
WITH {_SIDES_SQL},
differing AS (SELECT table_name FROM ({COLUMN_DIFF_SQL}) UNION
              SELECT table_name FROM ({MISSING_INDEXES_SQL}) UNION
              SELECT table_name FROM ({MISSING_FOREIGN_KEYS_SQL}))
SELECT table_name,
       CASE WHEN table_name IN (SELECT table_name FROM differing) THEN 'schema_diff'
            WHEN s.rows <> t.rows THEN 'row_count_diff' ELSE 'identical' END AS status,
       s.rows::BIGINT AS source_rows, t.rows::BIGINT AS dest_rows
FROM s JOIN t USING (table_name)
"""

ENUM_DIFF_SQL = """
WITH labels AS (SELECT side, enum_name, unnest(enum_values) AS label FROM catalog_enums),
named AS (SELECT enum_name, bool_or(side = 'source') AS s, bool_or(side = 'target') AS t
          FROM catalog_enums GROUP BY enum_name),
sides AS (SELECT enum_name, label, bool_or(side = 'source') AS s, bool_or(side = 'target') AS t
          FROM labels GROUP BY enum_name, label),
j AS (SELECT n.enum_name, n.s, n.t,
             coalesce(list_sort(list(l.label) FILTER (WHERE n.s AND n.t AND NOT l.t)), []) AS missing_labels,
             coalesce(list_sort(list(l.label) FILTER (WHERE n.s AND n.t AND NOT l.s)), []) AS extra_labels
      FROM named n LEFT JOIN sides l ON l.enum_name = n.enum_name GROUP BY n.enum_name, n.s, n.t)
SELECT enum_name, CASE WHEN NOT t THEN 'source_only' WHEN NOT s THEN 'dest_only'
                       ELSE 'labels_differ' END AS status, missing_labels, extra_labels
FROM j WHERE NOT (s AND t) OR len(missing_labels) > 0 OR len(extra_labels) > 0
"""

COMPARE_SUMMARY_SQL = f"""
WITH p AS ({TABLE_SET_DIFF_SQL}), v AS ({TABLE_STATUS_SQL}), e AS ({ENUM_DIFF_SQL}),
c AS (SELECT (SELECT count(*) FROM p WHERE presence = 'source_only') AS source_only_tables,
             (SELECT count(*) FROM p WHERE presence = 'dest_only') AS dest_only_tables,
             (SELECT count(*) FROM v) AS compared_tables,
             (SELECT count(*) FROM v WHERE status <> 'identical') AS differing_tables,
             (SELECT count(*) FROM v WHERE status = 'identical') AS identical_tables,
             (SELECT count(*) FROM e) AS differing_enums)
SELECT *, source_only_tables + dest_only_tables + differing_tables + differing_enums > 0 AS has_differences
FROM c
"""

SCHEMA_UPGRADE_PLAN_SQL = """
WITH base AS (SELECT DISTINCT side, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE'),
s AS (SELECT table_name FROM base WHERE side = 'source'), t AS (SELECT table_name FROM base WHERE side = 'target'),
c AS (
  SELECT DISTINCT ON (side, table_name, column_name) side, table_name, column_name, is_nullable,
         CASE WHEN data_type = 'USER-DEFINED' THEN udt_name
              WHEN data_type = 'character varying' AND character_maximum_length IS NOT NULL
              THEN 'character varying(' || character_maximum_length || ')'
              WHEN data_type = 'numeric' AND numeric_precision IS NOT NULL
              THEN 'numeric(' || numeric_precision || CASE WHEN coalesce(numeric_scale, 0) = 0 THEN '' ELSE ',' || numeric_scale END || ')'
              ELSE data_type END AS type
  FROM catalog_columns ORDER BY side, table_name, column_name, ordinal DESC),
both_sides AS (
  SELECT a.table_name, a.column_name, a.type, a.is_nullable, b.column_name AS found, b.type AS has_type, b.is_nullable AS has_null
  FROM c a LEFT JOIN c b ON b.side = 'target' AND b.table_name = a.table_name AND b.column_name = a.column_name
  WHERE a.side = 'source' AND a.table_name IN (SELECT * FROM s) AND a.table_name IN (SELECT * FROM t)),
e AS (SELECT side, enum_name, unnest(enum_values) AS label FROM catalog_enums)
SELECT DISTINCT 1 AS step, 'create_type' AS change, enum_name AS object_name, NULL::VARCHAR AS item_name,
       NULL::VARCHAR AS current_value, NULL::VARCHAR AS wanted_value
FROM catalog_enums WHERE side = 'source' AND enum_name NOT IN (SELECT enum_name FROM catalog_enums WHERE side = 'target')
UNION ALL SELECT DISTINCT 1, 'add_label', enum_name, label, NULL, NULL FROM e
WHERE side = 'source' AND enum_name IN (SELECT enum_name FROM catalog_enums WHERE side = 'target')
  AND NOT EXISTS (SELECT 1 FROM e f WHERE f.side = 'target' AND f.enum_name = e.enum_name AND f.label = e.label)
UNION ALL SELECT 2, 'create_table', table_name, NULL, NULL, NULL FROM s WHERE table_name NOT IN (SELECT * FROM t)
UNION ALL SELECT 3, 'add_column', table_name, column_name, NULL, type FROM both_sides WHERE found IS NULL
UNION ALL SELECT 3, 'change_type', table_name, column_name, has_type, type FROM both_sides WHERE has_type <> type
UNION ALL SELECT 3, 'change_nullability', table_name, column_name, has_null, is_nullable FROM both_sides WHERE has_null <> is_nullable
UNION ALL SELECT DISTINCT 4, 'create_index', table_name, indexname, NULL, NULL FROM catalog_indexes i
WHERE side = 'source' AND NOT ends_with(indexname, '_pkey') AND table_name IN (SELECT * FROM s)
  AND NOT EXISTS (SELECT 1 FROM catalog_indexes j WHERE j.side = 'target' AND j.table_name = i.table_name AND j.indexname = i.indexname)
"""

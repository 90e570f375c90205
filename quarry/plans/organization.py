"""Organization tree and user table: paths, subtrees, nested views,
documents, applied changes, new accounts, reference checks and salary
reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import trim_space
from quarry.operators.aggregates import nest_children
from quarry.operators.cleaning import filter_compare, filter_in
from quarry.operators.hierarchy import subtrees, tree_paths
from quarry.operators.joins import flag_reference, join_nested
from quarry.operators.ordering import number_rows
from quarry.session import use_utc
from quarry.sources.messages import payload_text, read_topics
from quarry.tables import read_table

USER_CHANGE = "op string, id bigint, name string, role string, departmentId bigint, isActive boolean"
USER_COLUMNS = ["id", "email", "name", "role", "department_id", "organization_id", "is_active", "city", "salary"]


def unit_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Every reachable unit with root, depth, paths and its direct member count."""
    paths = tree_paths(read_table(spark, base, "org_units"))
    members = read_table(spark, base, "users").where(F.col("department_id").isNotNull()) \
        .groupBy(F.col("department_id").alias("unit_id")).agg(F.count(F.lit(1)).alias("member_count"))
    j = paths.join(members, "unit_id", "left")
    return j.select("unit_id", "root_id", "depth", "path_ids", "path_names",
                    F.coalesce(F.col("member_count"), F.lit(0)).alias("member_count"))


def unit_subtree(spark: SparkSession, base: str, name: str = "Engineering") -> DataFrame:
    """Everything at or below the units named ``name`` (surrounding white space ignored)."""
    units = read_table(spark, base, "org_units")
    anchors = units.where(trim_space(F.col("name")) == name)
    return subtrees(units, anchors)


def user_nested_view(spark: SparkSession, base: str) -> DataFrame:
    """Users with their department and organization as nested records."""
    units = read_table(spark, base, "org_units")
    users = read_table(spark, base, "users").select("id", "name", "email", "role", "department_id", "organization_id")
    v = join_nested(users, units, "department_id", "unit_id", "department", {"id": "unit_id", "name": "name"})
    v = join_nested(v, units, "organization_id", "unit_id", "organization", {"id": "unit_id", "name": "name"})
    return v.select("id", "name", "email", "role", "department", "organization")


def organization_documents(spark: SparkSession, base: str) -> DataFrame:
    """One document per organization: its departments, each with its users."""
    units = read_table(spark, base, "org_units")
    users = read_table(spark, base, "users")
    orgs = units.where(F.col("kind") == "organization").select(F.col("unit_id").alias("id"), "name")
    depts = units.where(F.col("kind") == "department").select(
        F.col("unit_id").alias("dept_id"), F.col("name").alias("dept_name"), "organization_id")
    depts = nest_children(depts, users, "dept_id", "department_id", "users",
                          {"id": "id", "name": "name", "email": "email"}, "id")
    return nest_children(orgs, depts, "id", "organization_id", "departments",
                         {"id": "dept_id", "name": "dept_name", "users": "users"}, "id")


def user_changes(spark: SparkSession, base: str) -> DataFrame:
    msgs = read_topics(spark, base, "topic_messages", ["user-changes"], ["timestamp", "value"])
    c = msgs.select(F.from_json(payload_text(), USER_CHANGE).alias("c"), F.col("timestamp").alias("ts"),
                    F.col("partition").alias("part"), F.col("offset").alias("off")).select("c.*", "ts", "part", "off")
    return c.where(F.col("op").isin("update", "delete") & F.col("id").isNotNull())


def apply_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """New snapshot: a deleted key is gone (even if updated later); otherwise
    its last update sets the changed columns. Keys the table lacks are ignored.

    Changes collapse to one row per key first (a partial aggregate, so a hot
    key is summed per task), then meet the table in one join.
    """
    last = F.max(F.when(F.col("op") == "update", F.struct(
        "ts", "part", "off", "name", "role", "departmentId", "isActive")))
    per_key = changes.groupBy("id").agg(F.bool_or(F.col("op") == "delete").alias("__deleted"), last.alias("__u"))
    j = table.join(per_key, "id", "left").where(~F.coalesce(F.col("__deleted"), F.lit(False)))
    upd = F.col("__u").isNotNull()

    def pick(new, old):
        return F.when(upd, F.col(f"__u.{new}")).otherwise(F.col(old)).alias(old)

    return j.select("id", "email", pick("name", "name"), pick("role", "role"), pick("departmentId", "department_id"),
                    "organization_id", pick("isActive", "is_active"), "city", "salary")


def user_change_apply(spark: SparkSession, base: str) -> DataFrame:
    """The user table after the change stream."""
    return apply_changes(read_table(spark, base, "users"), user_changes(spark, base))


def versions(table: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of each user in ``table`` with the time it was in force.

    An update begins the next version and a delete ends the last one; what
    comes after a delete does nothing.
    """
    payload = {"name": "name", "role": "role", "department_id": "departmentId", "is_active": "isActive"}
    first = table.select("id", F.lit("update").alias("op"), *payload, F.lit(None).cast("timestamp").alias("ts"),
                         F.lit(None).cast("int").alias("part"), F.lit(None).cast("bigint").alias("off"))
    later = changes.join(table.select("id"), "id", "left_semi").select(
        "id", "op", *(F.col(old).alias(new) for new, old in payload.items()), "ts", "part", "off")
    in_order = Window.partitionBy("id").orderBy(F.asc_nulls_first("ts"), F.asc_nulls_first("part"), F.asc_nulls_first("off"))
    before = F.count_if(F.col("op") == "delete").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    steps = first.unionByName(later).withColumns({
        "deleted": F.coalesce(before, F.lit(0)) > 0, "version": F.row_number().over(in_order) - 1, "valid_to": F.lead("ts").over(in_order)})
    return steps.where("NOT deleted AND op = 'update'").select(
        "id", "version", *payload, F.col("ts").alias("valid_from"), "valid_to")


def user_history(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every user, to judge past events by the role and department held then."""
    use_utc(spark)
    return versions(read_table(spark, base, "users"), user_changes(spark, base))


def user_append_ids(spark: SparkSession, base: str) -> DataFrame:
    """New accounts for users that updates mention but the table lacks.

    Each unknown id counts once, at its first update; accounts are numbered
    in that order after the table's largest id (a distributed row number,
    no single-task window).
    """
    users = read_table(spark, base, "users")
    ups = user_changes(spark, base).where(F.col("op") == "update").join(users.select("id"), "id", "left_anti")
    first = ups.groupBy("id").agg(F.min(F.struct("ts", "part", "off", "name", "role", "departmentId")).alias("f"))
    first = first.select(F.col("id").alias("old_id"), "f.*")
    numbered = number_rows(first, [F.col("ts"), F.col("part"), F.col("off")], "rank")
    top = users.select(F.max("id")).scalar()
    return numbered.select(
        (F.coalesce(top, F.lit(0)) + F.col("rank")).alias("id"), "old_id", "name", "role",
        F.col("departmentId").alias("department_id"), F.lit(True).alias("is_active"))


def user_department_check(spark: SparkSession, base: str) -> DataFrame:
    """Each user flagged by whether its department exists."""
    users = read_table(spark, base, "users").select("id", "department_id")
    return flag_reference(users, read_table(spark, base, "org_units"), "department_id", "unit_id", "has_department")


def salary_by_department(spark: SparkSession, base: str) -> DataFrame:
    """Head count, true mean and top salary per department."""
    u = read_table(spark, base, "users").where(F.col("salary").isNotNull())
    return u.groupBy("department_id").agg(
        F.count(F.lit(1)).alias("user_count"), F.avg(F.col("salary").cast("double")).alias("mean_salary"),
        F.max("salary").alias("max_salary"))


def high_earners_in_cities(spark: SparkSession, base: str, above: int = 100000,
                           cities=("Norvale", "Amberton")) -> DataFrame:
    """Users earning strictly more than ``above`` in one of ``cities``."""
    u = filter_in(filter_compare(read_table(spark, base, "users"), "salary", gt=above), "city", cities)
    return u.select("id", "name", "city", "salary")


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

UNIT_HIERARCHY_SQL = """
WITH RECURSIVE t(unit_id, root_id, depth, path_ids, path_names) AS (
  SELECT u.unit_id, u.unit_id, 0, [u.unit_id], [u.name] FROM org_units u
  WHERE u.parent_id IS NULL OR u.parent_id NOT IN (SELECT unit_id FROM org_units)
  UNION ALL
  SELECT c.unit_id, t.root_id, t.depth + 1, list_append(t.path_ids, c.unit_id), list_append(t.path_names, c.name)
  FROM t JOIN org_units c ON c.parent_id = t.unit_id),
m AS (SELECT department_id, COUNT(*) AS n FROM users WHERE department_id IS NOT NULL GROUP BY department_id)
SELECT t.unit_id, t.root_id, CAST(t.depth AS INTEGER) AS depth, t.path_ids, t.path_names, COALESCE(m.n, 0) AS member_count
FROM t LEFT JOIN m ON m.department_id = t.unit_id
"""

UNIT_SUBTREE_SQL = """
WITH RECURSIVE s(anchor_id, unit_id, levels, seen) AS (
  SELECT unit_id, unit_id, 0, [unit_id] FROM org_units WHERE trim(name) = 'Engineering'
  UNION ALL
  SELECT s.anchor_id, c.unit_id, s.levels + 1, list_append(s.seen, c.unit_id)
  FROM s JOIN org_units c ON c.parent_id = s.unit_id WHERE NOT list_contains(s.seen, c.unit_id))
SELECT anchor_id, unit_id, CAST(levels AS INTEGER) AS levels FROM s
"""

USER_NESTED_VIEW_SQL = """
SELECT u.id, u.name, u.email, u.role, {'id': d.unit_id, 'name': d.name} AS department,
       {'id': o.unit_id, 'name': o.name} AS organization
FROM users u JOIN org_units d ON d.unit_id = u.department_id JOIN org_units o ON o.unit_id = u.organization_id
"""

ORGANIZATION_DOCUMENTS_SQL = """
WITH du AS (SELECT department_id, list({'id': id, 'name': name, 'email': email} ORDER BY id) AS users
            FROM users GROUP BY department_id),
d AS (SELECT g.organization_id, list({'id': g.unit_id, 'name': g.name, 'users': COALESCE(du.users, [])} ORDER BY g.unit_id) AS departments
      FROM org_units g LEFT JOIN du ON du.department_id = g.unit_id WHERE g.kind = 'department' GROUP BY g.organization_id)
SELECT o.unit_id AS id, o.name, COALESCE(d.departments, []) AS departments
FROM org_units o LEFT JOIN d ON d.organization_id = o.unit_id WHERE o.kind = 'organization'
"""

_CHANGES_SQL = """msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages
         WHERE topic = 'user-changes'),
ch AS (SELECT json_extract_string(v, '$.op') AS op, CAST(json_extract(v, '$.id') AS BIGINT) AS id,
              json_extract_string(v, '$.name') AS name, json_extract_string(v, '$.role') AS role,
              CAST(json_extract(v, '$.departmentId') AS BIGINT) AS department_id,
              CAST(json_extract(v, '$.isActive') AS BOOLEAN) AS is_active, ts, part, off
       FROM (SELECT decode(value) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off FROM msgs)),
valid AS (SELECT * FROM ch WHERE op IN ('update', 'delete') AND id IS NOT NULL)"""

USER_CHANGE_APPLY_SQL = f"""
WITH {_CHANGES_SQL},
last AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts DESC, part DESC, off DESC) AS rn
                        FROM valid WHERE op = 'update') WHERE rn = 1)
SELECT u.id, u.email,
  CASE WHEN l.id IS NOT NULL THEN l.name ELSE u.name END AS name,
  CASE WHEN l.id IS NOT NULL THEN l.role ELSE u.role END AS role,
  CASE WHEN l.id IS NOT NULL THEN l.department_id ELSE u.department_id END AS department_id,
  u.organization_id,
  CASE WHEN l.id IS NOT NULL THEN l.is_active ELSE u.is_active END AS is_active,
  u.city, u.salary
FROM users u LEFT JOIN last l ON l.id = u.id
WHERE u.id NOT IN (SELECT id FROM valid WHERE op = 'delete')
"""

USER_APPEND_IDS_SQL = f"""
WITH {_CHANGES_SQL},
firsts AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY id ORDER BY ts, part, off) AS rn
                          FROM valid WHERE op = 'update' AND id NOT IN (SELECT id FROM users)) WHERE rn = 1)
SELECT (SELECT MAX(id) FROM users) + ROW_NUMBER() OVER (ORDER BY ts, part, off) AS id, id AS old_id, name, role,
       department_id, true AS is_active
FROM firsts
"""

USER_DEPARTMENT_CHECK_SQL = """
SELECT id, department_id, department_id IS NOT NULL AND department_id IN (SELECT unit_id FROM org_units) AS has_department
FROM users
"""

SALARY_BY_DEPARTMENT_SQL = """
SELECT department_id, COUNT(*) AS user_count, AVG(CAST(salary AS DOUBLE)) AS mean_salary, MAX(salary) AS max_salary
FROM users WHERE salary IS NOT NULL GROUP BY department_id
"""

HIGH_EARNERS_IN_CITIES_SQL = """
SELECT id, name, city, salary FROM users WHERE salary > 100000 AND city IN ('Norvale', 'Amberton')
"""

USER_HISTORY_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM topic_messages WHERE topic = 'user-changes'),
c AS (SELECT CAST(json_extract(v, '$.id') AS BIGINT) AS id, json_extract_string(v, '$.op') AS op, json_extract_string(v, '$.name') AS name,
             json_extract_string(v, '$.role') AS role, CAST(json_extract(v, '$.departmentId') AS BIGINT) AS department_id,
             CAST(json_extract(v, '$.isActive') AS BOOLEAN) AS is_active, ts, part, off
      FROM (SELECT decode(value) AS v, "timestamp" AS ts, "partition" AS part, "offset" AS off FROM msgs)),
steps AS (SELECT id, 'update' AS op, name, role, department_id, is_active, NULL AS ts, NULL AS part, NULL AS off FROM users
          UNION ALL SELECT * FROM c WHERE op IN ('update', 'delete') AND id IN (SELECT id FROM users)),
numbered AS (SELECT *, row_number() OVER w - 1 AS version, lead(ts) OVER w AS valid_to FROM steps
             WINDOW w AS (PARTITION BY id ORDER BY ts NULLS FIRST, part NULLS FIRST, off NULLS FIRST)),
ended AS (SELECT id, min(version) AS last FROM numbered WHERE op = 'delete' GROUP BY id)
SELECT n.id, CAST(n.version AS INTEGER) AS version, n.name, n.role, n.department_id, n.is_active, n.ts AS valid_from, n.valid_to
FROM numbered n LEFT JOIN ended e USING (id) WHERE n.op = 'update' AND (e.last IS NULL OR n.version < e.last)
"""

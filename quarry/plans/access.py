"""Access audit: judge logged API requests against roles and module flags.

Roles inherit permissions: user < department_head < admin < super_admin.
The grant table is expanded from each role's own permissions and its parent
role, then joined to the requests (it is a small constant table, broadcast).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.messages import payload_text, read_topics
from quarry.tables import read_table

# Permissions each role holds itself, before inheritance.
ROLE_OWN_PERMISSIONS = {
    "user": ["read_user", "read_organization", "read_department", "read_meeting", "read_equipment",
             "create_meeting"],
    "department_head": ["create_user", "update_user", "delete_user", "create_meeting", "update_meeting",
                        "delete_meeting", "create_equipment", "update_equipment", "delete_equipment"],
    "admin": ["update_organization", "create_department", "update_department", "delete_department"],
    "super_admin": ["delete_organization", "create_organization"],
}
# Each role inherits every permission of its parent role.
ROLE_PARENT = {"department_head": "user", "admin": "department_head", "super_admin": "admin"}

INHERITED_GRANTS = """
WITH RECURSIVE held(role, ancestor, passed) AS (
  SELECT role, role, array(role) FROM (SELECT role FROM {own} UNION SELECT role FROM {parents})
  UNION ALL
  SELECT h.role, p.parent, array_append(h.passed, p.parent)
  FROM held h JOIN {parents} p ON p.role = h.ancestor WHERE NOT array_contains(h.passed, p.parent))
SELECT DISTINCT h.role, o.permission FROM held h JOIN {own} o ON o.role = h.ancestor
"""

API_REQUEST = "requestId bigint, userId bigint, organizationId bigint, permission string"


def role_grants(own: DataFrame, parents: DataFrame) -> DataFrame:
    """Expand (role, permission) grants through role inheritance.

    ``parents`` has (role, parent). Every role holds its own grants and those
    of all its ancestors; roles that inherit in a circle hold the same ones.
    One recursive query does it, as part of the job that uses the grants.
    """
    return own.sparkSession.sql(INHERITED_GRANTS, own=own, parents=parents)


def default_grants(spark: SparkSession) -> DataFrame:
    """The grants of the fixed roles, inherited ones included (58 rows)."""
    def table(rows: list[tuple[str, str]], second: str) -> DataFrame:
        """Constants of the plan, which need no Python worker."""
        structs = [F.struct(F.lit(role).alias("role"), F.lit(value).alias(second)) for role, value in rows]
        return spark.range(0, 1, 1, 1).select(F.inline(F.array(*structs)))

    own = [(role, permission) for role, permissions in ROLE_OWN_PERMISSIONS.items() for permission in permissions]
    return role_grants(table(own, "permission"), table([*ROLE_PARENT.items()], "parent"))


def audit(requests: DataFrame, users: DataFrame, units: DataFrame, grants: DataFrame) -> DataFrame:
    """Reason (first that applies) and ``allowed`` for every request."""
    u = users.select(F.col("id").alias("__uid"), F.lower(F.col("role")).alias("__role"))
    orgs = units.where(F.col("kind") == "organization").select(
        F.col("unit_id").alias("__oid"), F.col("meeting_enabled").alias("__meet"),
        F.col("equipment_enabled").alias("__equip"))
    g = F.broadcast(grants.select(F.col("role").alias("__grole"), F.col("permission").alias("__gperm"),
                                  F.lit(True).alias("__granted")))
    roles = list(ROLE_OWN_PERMISSIONS)
    r = (requests.join(u, F.col("userId") == F.col("__uid"), "left")
         .join(orgs, F.col("organizationId") == F.col("__oid"), "left")
         .join(g, (F.col("__role") == F.col("__grole")) & (F.col("permission") == F.col("__gperm")), "left"))
    perm = F.col("permission")
    disabled = ((perm.endswith("_meeting") & ~F.coalesce(F.col("__meet"), F.lit(False)))
                | (perm.endswith("_equipment") & ~F.coalesce(F.col("__equip"), F.lit(False))))
    reason = (F.when(F.col("__uid").isNull(), "unknown_user")
              .when(F.col("__oid").isNull(), "unknown_organization")
              .when(F.col("__role").isNull() | ~F.col("__role").isin(roles), "unknown_role")
              .when(F.coalesce(disabled, F.lit(False)), "module_disabled")
              .when(F.col("__granted").isNull(), "not_permitted"))
    return r.select(F.col("requestId").alias("request_id"), F.col("userId").alias("user_id"),
                    F.col("organizationId").alias("organization_id"), "permission",
                    reason.isNull().alias("allowed"), reason.alias("reason"))


def access_audit(spark: SparkSession, base: str) -> DataFrame:
    """Judge every logged API request."""
    msgs = read_topics(spark, base, "topic_messages", ["api-requests"], ["value"])
    reqs = msgs.select(F.from_json(payload_text(), API_REQUEST).alias("p")).select("p.*")
    return audit(reqs, read_table(spark, base, "users"), read_table(spark, base, "org_units"), default_grants(spark))


def held_permissions(users: DataFrame, units: DataFrame, grants: DataFrame) -> DataFrame:
    """One row per user and permission that the role grants and the organization's modules allow.

    Users without a known role or organization hold none.
    """
    organizations = units.where("kind = 'organization'").select(
        F.col("unit_id").alias("organization_id"), "meeting_enabled", "equipment_enabled")
    held = users.select(F.col("id").alias("user_id"), "organization_id", F.lower("role").alias("role")).join(
        organizations, "organization_id").join(grants, "role")
    return held.where((~F.col("permission").endswith("_meeting") | F.col("meeting_enabled"))
                      & (~F.col("permission").endswith("_equipment") | F.col("equipment_enabled"))).select(
        "user_id", "organization_id", "role", "permission")


def user_permission_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Every permission that each user really holds, for an access review."""
    return held_permissions(read_table(spark, base, "users"), read_table(spark, base, "org_units"), default_grants(spark))


# ---------------------------------------------------------------- the same results in SQL (DuckDB dialect), checked by the tests

ACCESS_AUDIT_SQL = """
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", value FROM topic_messages WHERE topic = 'api-requests'),
req AS (SELECT CAST(json_extract(v, '$.requestId') AS BIGINT) AS request_id,
               CAST(json_extract(v, '$.userId') AS BIGINT) AS user_id,
               CAST(json_extract(v, '$.organizationId') AS BIGINT) AS organization_id,
               json_extract_string(v, '$.permission') AS permission
        FROM (SELECT decode(value) AS v FROM msgs)),
own(role, permission) AS (VALUES
  ('user', 'read_user'), ('user', 'read_organization'), ('user', 'read_department'), ('user', 'read_meeting'),
  ('user', 'read_equipment'), ('user', 'create_meeting'),
  ('department_head', 'create_user'), ('department_head', 'update_user'), ('department_head', 'delete_user'),
  ('department_head', 'create_meeting'), ('department_head', 'update_meeting'), ('department_head', 'delete_meeting'),
  ('department_head', 'create_equipment'), ('department_head', 'update_equipment'), ('department_head', 'delete_equipment'),
  ('admin', 'update_organization'), ('admin', 'create_department'), ('admin', 'update_department'),
  ('admin', 'delete_department'),
  ('super_admin', 'delete_organization'), ('super_admin', 'create_organization')),
lvl(role, rank) AS (VALUES ('user', 1), ('department_head', 2), ('admin', 3), ('super_admin', 4)),
grants AS (SELECT DISTINCT l.role, o.permission FROM lvl l JOIN lvl a ON a.rank <= l.rank JOIN own o ON o.role = a.role),
j AS (SELECT r.*, u.id AS uid, lower(u.role) AS role, g.unit_id AS oid, g.meeting_enabled, g.equipment_enabled
      FROM req r LEFT JOIN users u ON u.id = r.user_id
      LEFT JOIN (SELECT * FROM org_units WHERE kind = 'organization') g ON g.unit_id = r.organization_id),
k AS (SELECT j.*, CASE
        WHEN uid IS NULL THEN 'unknown_user'
        WHEN oid IS NULL THEN 'unknown_organization'
        WHEN role IS NULL OR role NOT IN ('user', 'department_head', 'admin', 'super_admin') THEN 'unknown_role'
        WHEN (suffix(permission, '_meeting') AND NOT COALESCE(meeting_enabled, false))
          OR (suffix(permission, '_equipment') AND NOT COALESCE(equipment_enabled, false)) THEN 'module_disabled'
        WHEN NOT EXISTS (SELECT 1 FROM grants WHERE grants.role = j.role AND grants.permission = j.permission)
          THEN 'not_permitted' END AS reason
      FROM j)
SELECT request_id, user_id, organization_id, permission, reason IS NULL AS allowed, reason FROM k
"""

USER_PERMISSION_MATRIX_SQL = """
WITH own(role, permission, level) AS (VALUES
  ('user', 'read_user', 1), ('user', 'read_organization', 1), ('user', 'read_department', 1), ('user', 'read_meeting', 1),
  ('user', 'read_equipment', 1), ('user', 'create_meeting', 1),
  ('department_head', 'create_user', 2), ('department_head', 'update_user', 2), ('department_head', 'delete_user', 2),
  ('department_head', 'update_meeting', 2), ('department_head', 'delete_meeting', 2), ('department_head', 'create_equipment', 2),
  ('department_head', 'update_equipment', 2), ('department_head', 'delete_equipment', 2),
  ('admin', 'update_organization', 3), ('admin', 'create_department', 3), ('admin', 'update_department', 3),
  ('admin', 'delete_department', 3),
  ('super_admin', 'create_organization', 4), ('super_admin', 'delete_organization', 4)),
roles AS (SELECT DISTINCT role, level FROM own)
SELECT u.id AS user_id, u.organization_id, r.role, o.permission
FROM users u JOIN roles r ON r.role = lower(u.role) JOIN own o ON o.level <= r.level
JOIN org_units g ON g.unit_id = u.organization_id AND g.kind = 'organization'
WHERE (NOT suffix(o.permission, '_meeting') OR g.meeting_enabled)
  AND (NOT suffix(o.permission, '_equipment') OR g.equipment_enabled)
"""

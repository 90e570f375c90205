"""The office services as one job: every decision stored once, and the use of each organization reported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.plans import access, meetings, office
from quarry.session import use_utc, work_dir
from quarry.tables import read_table


def office_services_job(spark: SparkSession, base: str) -> DataFrame:
    """Decide all access, room and equipment requests, store the decisions, and count their use by organization.

    Below one folder are stored: ``access``, ``rooms``, ``participants``,
    ``equipment`` and ``return_notices`` (one for each returned unit).
    """
    use_utc(spark)
    out = work_dir(spark, "office_services")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{out}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out}/{name}")

    users, units, resources = (read_table(spark, base, t) for t in ("users", "org_units", "resources"))
    requests = stored(access.access_audit(spark, base), "access")
    rooms = stored(meetings.admit(meetings.meeting_requests(spark, base), users, resources.where("kind = 'room'")), "rooms")
    stored(meetings.participants(rooms.where("admitted"), users), "participants")
    equipment = stored(office.equipment_decisions(spark, base), "equipment")
    returned = equipment.where("kind = 'return' AND ok")
    stored(returned.select("request_id", "ref_id", "item_id", "user_id", F.explode(F.sequence(F.lit(1), "units")).alias("unit")), "return_notices")

    owners = resources.select("resource_id", "organization_id")
    lent = F.when(F.col("kind") == "allocate", F.col("units")).otherwise(-F.col("units"))
    by_item = equipment.where("ok").groupBy(F.col("item_id").alias("resource_id")).agg(F.sum(lent).alias("n"))
    by_room = rooms.where("admitted").groupBy(F.col("roomId").alias("resource_id")).agg(F.count("*").alias("n"))
    one = F.lit(1).alias("n")
    counted = {
        "departments": units.where("kind = 'department'").select("organization_id", one),
        "users": users.select("organization_id", one),
        "requests": requests.select("organization_id", one),
        "denied_requests": requests.where("NOT allowed").select("organization_id", one),
        "meetings": by_room.join(owners, "resource_id").select("organization_id", "n"),
        "units_on_loan": by_item.join(owners, "resource_id").select("organization_id", "n"),
    }
    report = units.where("kind = 'organization'").select(F.col("unit_id").alias("organization_id"), "name")
    for name, rows in counted.items():
        report = report.join(rows.groupBy("organization_id").agg(F.sum("n").alias(name)), "organization_id", "left")
    return report.fillna(0, [*counted])


OFFICE_SERVICES_JOB_SQL = f"""
WITH access AS ({access.ACCESS_AUDIT_SQL}),
rooms AS ({meetings.ROOM_BOOKING_ADMISSION_SQL}),
allocated AS ({office.EQUIPMENT_ALLOCATION_SQL}),
returned AS ({office.EQUIPMENT_RELEASE_SQL})
SELECT o.unit_id AS organization_id, o.name,
  (SELECT COUNT(*) FROM org_units d WHERE d.kind = 'department' AND d.organization_id = o.unit_id) AS departments,
  (SELECT COUNT(*) FROM users u WHERE u.organization_id = o.unit_id) AS users,
  (SELECT COUNT(*) FROM access a WHERE a.organization_id = o.unit_id) AS requests,
  (SELECT COUNT(*) FROM access a WHERE a.organization_id = o.unit_id AND NOT a.allowed) AS denied_requests,
  (SELECT COUNT(*) FROM rooms m JOIN resources r ON r.resource_id = m.room_id
   WHERE m.admitted AND r.organization_id = o.unit_id) AS meetings,
  (SELECT COALESCE(SUM(a.quantity), 0) FROM allocated a JOIN resources r ON r.resource_id = a.item_id
   WHERE a.accepted AND r.organization_id = o.unit_id
     AND a.request_id NOT IN (SELECT allocation_request_id FROM returned)) AS units_on_loan
FROM org_units o WHERE o.kind = 'organization'
"""

"""Groups of accounts linked by shared devices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.json_text import get_string_member
from daybook.operators.components import connected_components
from daybook.operators.joins import lookup
from daybook.sources.scratch import stage


def extract_user_devices(log: DataFrame) -> DataFrame:
    """Extract the distinct ``(id_user, device)`` pairs from the log's incoming payloads."""
    # The explode blocks pushdown of the device filter, which would parse each row a second time.
    device = F.explode(F.array(get_string_member("incoming_params", "device"))).alias(
        "device"
    )
    user_devices = log.where("id_user IS NOT NULL").select("id_user", device)
    return user_devices.where("device <> ''").distinct()


def group_linked_users(log: DataFrame, operations: DataFrame) -> DataFrame:
    """Return each user with a device, with their group's minimum id, size and operation count.

    Groups are the connected components of users who share devices. Each user is linked only to the
    device's minimum user id, so a public terminal adds one edge per user rather than one per pair.
    """
    devices = stage(extract_user_devices(log))
    first_users = devices.groupBy("device").agg(F.expr("min(id_user) AS first_user"))
    edges = lookup(devices, first_users, "device").selectExpr(
        "id_user AS a", "first_user AS b"
    )
    components = connected_components(edges).withColumnRenamed("node", "id_user")

    members = stage(
        devices.select("id_user")
        .distinct()
        .join(components, "id_user", "left")
        .join(operations.groupBy("id_user").count(), "id_user", "left")
        .selectExpr("id_user", "coalesce(component, id_user) AS component", "count")
    )
    groups = members.groupBy("component").agg(
        F.expr("min(id_user) AS group_id"),
        F.expr("count(*) AS group_size"),
        F.expr("coalesce(sum(count), 0) AS group_operations"),
    )
    return lookup(members.drop("count"), groups, "component").drop("component")

"""Detect people connected through shared addresses, which cause city and seller key violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmart.operators.combine import join_skewed
from starmart.operators.components import connected_components
from starmart.warehouse.build import Source, WarehouseBuild


def shared_address_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each person with an address link to their connected component in the shared-address graph.

    The group ID is the component's minimum entity ID. Residents are linked to the minimum ID at their address
    rather than pairwise, so a large building needs only one edge per resident.
    """
    extracts = WarehouseBuild.of(spark, source).extracts
    links = extracts.read("entity_address")
    resident_id_ranges = links.groupBy("address_id").agg(
        F.min("entity_id").alias("lowest"), F.max("entity_id").alias("highest")
    )
    edges = join_skewed(
        links, resident_id_ranges.where("lowest < highest"), ["address_id"], "inner"
    )
    components = connected_components(edges, "entity_id", "lowest").withColumnRenamed(
        "node", "entity_id"
    )

    employees = (
        extracts.read("person")
        .where("is_employee")
        .selectExpr("entity_id", "1 as employee")
    )
    groups = (
        components.join(employees, "entity_id", "left")
        .groupBy("component")
        .agg(
            F.min("entity_id").alias("group_id"),
            count("*").alias("group_size"),
            count("employee").alias("group_employees"),
        )
    )
    people = links.select("entity_id").distinct().join(employees, "entity_id", "left")
    return people.join(
        join_skewed(components, groups, ["component"]), "entity_id", "left"
    ).selectExpr(
        "entity_id",
        "coalesce(group_id, entity_id) as group_id",
        "coalesce(group_size, 1) as group_size",
        "coalesce(group_employees, employee, 0) as group_employees",
    )

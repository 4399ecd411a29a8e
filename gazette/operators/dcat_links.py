"""Validate referential integrity between the nodes of DCAT documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gazette.functions.rules import first_violated_rule, violations


def find_link_violations(nodes: DataFrame, id_column: str) -> DataFrame:
    """Return ``(id_column, rule, uri)`` violations in ``read_nodes`` output. ``id_column`` identifies the document.

    ``nodes`` is read several times and should be staged.
    """
    tag = F.col("tag")
    document_rules = {
        "unreadable": ~F.every("well_formed"),
        "catalog_count": F.count_if(tag == "Catalog") != 1,
    }
    invalid_documents = (
        nodes.groupBy(id_column)
        .agg(first_violated_rule(document_rules).alias("rule"))
        .filter(F.isnotnull("rule"))
    )

    def select_nodes(tag_name: str, uri: Column) -> DataFrame:
        return nodes.filter(tag == tag_name).withColumn("uri", uri)

    uri_occurrences = select_nodes("Catalog", F.explode("links")).union(
        select_nodes("Dataset", F.col("about"))
    )
    link_count = F.col("link_count")
    dataset_count = F.col("dataset_count")
    mismatches = violations(
        uri_occurrences.groupBy(id_column, "uri").agg(
            F.count_if(tag == "Catalog").alias("link_count"),
            F.count_if(tag == "Dataset").alias("dataset_count"),
        ),
        [id_column, "uri"],
        {
            "repeated_link": link_count > 1,
            "dangling_link": dataset_count == 0,
            "unlinked_dataset": link_count == 0,
            "repeated_dataset": dataset_count > 1,
        },
    )

    organizations = (
        nodes.filter(tag == "Organization")
        .select(id_column, F.col("about").alias("publisher"))
        .distinct()
    )
    single_publisher = F.when(F.size("publishers") == 1, F.get("publishers", 0))
    unresolved_publishers = (
        nodes.filter(tag.isin("Catalog", "Dataset"))
        .withColumn("publisher", single_publisher)
        .join(organizations, [id_column, "publisher"], "left_anti")
        .select(
            id_column, F.col("about").alias("uri"), F.lit("publisher").alias("rule")
        )
        .distinct()
    )
    node_violations = mismatches.unionByName(unresolved_publishers).join(
        invalid_documents, id_column, "left_anti"
    )
    return invalid_documents.withColumn("uri", F.lit("")).unionByName(node_violations)

"""Read the nodes of DCAT documents in RDF/XML, extracting only the fields needed to link them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gazette.sources.xml import Attribute, Each, First, Name, read_documents

LINK_LAYOUT = {"resource": Attribute("resource")}
NODE_LAYOUT = {
    "tag": Name(),
    "about": Attribute("about"),
    "publishers": Each("publisher", LINK_LAYOUT),
    "links": Each("dataset", LINK_LAYOUT),
}


def read_nodes(files: DataFrame, content_column: str) -> DataFrame:
    """Return one row per child of each document's root, with ``tag``, ``about``, ``publishers`` and ``links``.

    Missing URIs become empty strings. A document without nodes still produces one row with its ``well_formed`` flag.
    """
    root = First("*", {"nodes": Each("Catalog|Dataset|Organization", NODE_LAYOUT)})
    documents = read_documents(
        files, content_column, root, pulled="nodes", with_attributes=True
    )
    empty_string = F.lit("")
    uris = {
        name: F.transform(
            f"{name}.resource", lambda resource: F.coalesce(resource, empty_string)
        )
        for name in ("publishers", "links")
    }
    nodes = documents.select("*", F.inline_outer("nodes")).drop("nodes", "has_root")
    return nodes.withColumns(uris | {"about": F.coalesce("about", empty_string)})

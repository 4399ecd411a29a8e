"""Job registry: the public functions in ``plans`` and ``streaming`` that take ``(spark, data_dir)``, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gazette.plans import (
    audits,
    catalog,
    data_review,
    exports,
    imports,
    intake,
    metadata,
    publication,
    vote_analysis,
    votes,
)
from gazette.streaming import delivery_streams, release_streams, vote_streams

MODULES = [
    publication,
    intake,
    data_review,
    metadata,
    catalog,
    exports,
    imports,
    audits,
    votes,
    vote_analysis,
    delivery_streams,
    vote_streams,
    release_streams,
]

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}

"""Expected results for each job, computed with reference SQL where possible and plain Python otherwise."""

from functools import cache

import pyarrow as pa
from tests.support.compare import ReferenceDatabase, read_table
from tests.support.votes_by_hand import compute_vote_results

VOTE_JOBS = [
    "scan_vote_headers",
    "flatten_vote_results",
    "pick_voter_subtotals",
    "type_vote_results",
    "check_vote_files",
    "check_parent_votes",
    "check_vote_fields",
    "check_ballot_balance",
    "repeated_federal_ids",
    "convert_vote_files",
    "vote_file_verdicts",
    "vote_redelivery_changes",
    "upsert_vote_archive",
    "publish_vote_dataset",
    "stream_vote_files",
]

_get_database = cache(ReferenceDatabase)


@cache
def _vote_results(data_dir: str) -> dict[str, list[dict]]:
    return compute_vote_results(
        read_table(data_dir, "vote_files"), read_table(data_dir, "vote_archive")
    )

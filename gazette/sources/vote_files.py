"""Parse vote result XML into nested rows: each file has an ``entries`` array, and each entry a ``circles`` array."""

from pyspark.sql import DataFrame

from gazette.sources.xml import (
    Count,
    Each,
    First,
    Layout,
    Value,
    read_documents,
    stream_documents,
)

# XML namespaces for the result delivery itself, its header and the domain of influence.
NAMESPACES = {
    "": "http://standards.example/xmlns/vote/1",
    "header": "http://standards.example/xmlns/header/5",
    "domain": "http://standards.example/xmlns/domain/5",
}

# The equivalent namespaces in the Swiss e-government standards eCH-0252, eCH-0058 and eCH-0155.
ECH_NAMESPACES = {
    "": "http://www.ech.ch/xmlns/eCH-0252/1",
    "header": "http://www.ech.ch/xmlns/eCH-0058/5",
    "domain": "http://www.ech.ch/xmlns/eCH-0155/5",
}


def count_of(name: str) -> str:
    """Return the name of the field that holds the occurrence count of a value's source element."""
    return f"{name}_count"


def _values_with_counts(**paths: str) -> Layout:
    """Build a layout with a value and an occurrence count for each element that may appear only once."""
    values = {name: Value(path) for name, path in paths.items()}
    return values | {count_of(name): Count(path) for name, path in paths.items()}


DELIVERY_LAYOUT = {
    "message_id": Value("deliveryHeader/header:messageId"),
    "message_date": Value("deliveryHeader/header:messageDate"),
    "test_flag": Value("deliveryHeader/header:testDeliveryFlag"),
    "base_count": Count("voteBaseDelivery"),
    **_values_with_counts(
        polling_day="voteBaseDelivery/pollingDay",
        declared_entries="voteBaseDelivery/numberOfEntries",
    ),
}

VOTE_LAYOUT = {
    "polling_day": Value("pollingDay"),
    "other_ids": Each(
        "otherIdentification", {"name": Value("idName"), "id": Each("id")}
    ),
    "titles": Each(
        "voteTitleInformation",
        {
            "language": Value("language"),
            "title": Each("voteTitle"),
            "short": Each("voteTitleShort"),
        },
    ),
}

ENTRY_LAYOUT = {
    "votes": Each("vote", VOTE_LAYOUT),
    "untrimmed_vote_ids": Each("vote/voteIdentification"),
    "untrimmed_parent_ids": Each("vote/mainVoteIdentification"),
    "untrimmed_circle_ids": Each("countingCircleInfo/countingCircle/countingCircleId"),
    **_values_with_counts(
        geschaeft_id="vote/voteIdentification",
        hauptgeschaeft_id="vote/mainVoteIdentification",
        geschaeftstyp_code="vote/voteSubType",
        ebene_code="vote/domainOfInfluence/domain:domainOfInfluenceType",
        einflussbereich_id="vote/domainOfInfluence/domain:domainOfInfluenceIdentification",
    ),
}

CIRCLE_LAYOUT = {
    "description_count": Count("countingCircle"),
    "result_count": Count("resultData"),
}

RESULT_LAYOUT = {
    "subtotals": Each(
        "resultData/countOfVotersInformation/subtotalInfo",
        _values_with_counts(voter_type="voterType", sex="sex", voters="countOfVoters"),
    ),
    **_values_with_counts(
        gemeinde_bfs_nr="countingCircle/countingCircleId",
        gemeinde_name="countingCircle/countingCircleName",
        auszaehlkreis_code="countingCircle/domainOfInfluenceType",
        fully_counted_code="resultData/fullyCountedTrue",
        freigegeben_am="resultData/releasedTimeStamp",
        gesperrt_am="resultData/lockoutTimeStamp",
        stimmbeteiligung_prozent="resultData/voterTurnout",
        stimmberechtigte="resultData/countOfVotersInformation/countOfVotersTotal",
        stimmrechtsausweise_urne="resultData/votingCardInformationType/countOfVotingCardsReceivedInBallotbox",
        stimmrechtsausweise_brieflich="resultData/votingCardInformationType/countOfVotingCardsReceivedByMail",
        stimmzettel_eingegangen="resultData/receivedVotes",
        stimmzettel_ungueltig="resultData/receivedInvalidVotes",
        stimmzettel_leer="resultData/receivedEmptyVotes",
        stimmzettel_gueltig="resultData/receivedValidVotes",
        yes_votes="resultData/countOfYesVotes",
        no_votes="resultData/countOfNoVotes",
        stimmen_ohne_antwort="resultData/countOfVotesWithoutAnswer",
    ),
}


def read_vote_documents(
    files: DataFrame,
    *,
    with_results: bool = True,
    namespaces: dict[str, str] = NAMESPACES,
) -> DataFrame:
    """Parse the ``file_text`` of each file. A file with a DOCTYPE is treated as malformed.

    File-level validation does not need the vote counts and runs faster with ``with_results=False``.
    """
    root = _build_delivery_field(with_results)
    return read_documents(
        files,
        "file_text",
        root,
        pulled="entries",
        namespaces=namespaces,
        allow_doctype=False,
    )


def stream_vote_documents(
    files: DataFrame,
    *,
    with_results: bool = True,
    namespaces: dict[str, str] = NAMESPACES,
) -> DataFrame:
    """Like ``read_vote_documents``, but stream each file from ``file_uri``. See ``stream_documents`` for the output."""
    root = _build_delivery_field(with_results)
    return stream_documents(
        files, "file_uri", root, "entries", namespaces=namespaces, allow_doctype=False
    )


def _build_delivery_field(with_results: bool) -> First:
    circles = Each(
        "countingCircleInfo",
        CIRCLE_LAYOUT | RESULT_LAYOUT if with_results else CIRCLE_LAYOUT,
    )
    return First(
        "delivery",
        DELIVERY_LAYOUT
        | {
            "entries": Each(
                "voteBaseDelivery/voteInfo", ENTRY_LAYOUT | {"circles": circles}
            )
        },
    )

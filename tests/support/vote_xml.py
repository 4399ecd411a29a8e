"""A synthetic vote result XML file and intentionally invalid variants of it."""

from tests.support.builders import at

BASE = "http://standards.example/xmlns/"
TITLE = 'Brücke; "neu"\nüber den Bach'


def counting_circle(
    circle_id: str,
    yes: int = 30,
    no: int = 15,
    unanswered: int | None = None,
    detailed: bool = True,
) -> str:
    details_xml = (
        "<votingCardInformationType><countOfVotingCardsReceivedInBallotbox>8</countOfVotingCardsReceivedInBallotbox>"
        "<countOfVotingCardsReceivedByMail>42</countOfVotingCardsReceivedByMail></votingCardInformationType>"
        "<releasedTimeStamp>2026-06-14T13:15:00+02:00</releasedTimeStamp>"
        "<lockoutTimeStamp>2026-06-14T23:20:00Z</lockoutTimeStamp><voterTurnout>62.50</voterTurnout>"
    )
    subtotals = [
        "<voterType>1</voterType><sex>1</sex><countOfVoters>35</countOfVoters>",
        "<sex>1</sex><countOfVoters>38</countOfVoters>",
        "<sex> 2 </sex><countOfVoters>042</countOfVoters>",
        *(
            ["<voterType>1</voterType><countOfVoters>73</countOfVoters>"]
            if detailed
            else []
        ),
    ]
    unanswered_xml = (
        ""
        if unanswered is None
        else f"<countOfVotesWithoutAnswer>{unanswered}</countOfVotesWithoutAnswer>"
    )
    return (
        f"<countingCircleInfo><countingCircle><countingCircleId>{circle_id}</countingCircleId>"
        f"<countingCircleName>Town {circle_id}</countingCircleName><domainOfInfluenceType>MU</domainOfInfluenceType>"
        "</countingCircle><resultData><countOfVotersInformation><countOfVotersTotal>80</countOfVotersTotal>"
        + "".join(f"<subtotalInfo>{subtotal}</subtotalInfo>" for subtotal in subtotals)
        + f"</countOfVotersInformation>{details_xml if detailed else ''}"
        f"<fullyCountedTrue>{'1' if detailed else 'false'}</fullyCountedTrue>"
        "<receivedVotes>\n50\n</receivedVotes><receivedInvalidVotes>2</receivedInvalidVotes>"
        "<receivedEmptyVotes>3</receivedEmptyVotes><receivedValidVotes>4<!-- split -->5</receivedValidVotes>"
        f"<h:countOfYesVotes>999</h:countOfYesVotes><countOfYesVotes>{yes}</countOfYesVotes>"
        f"<countOfNoVotes>{no}</countOfNoVotes>{unanswered_xml}</resultData></countingCircleInfo>"
    )


def vote(
    vote_id: str,
    level: str,
    subtype: int,
    circles: list[str],
    parent: str = "",
    federal_id: str = "",
) -> str:
    ids = {"idKanton": "K7"} | ({"idBund": federal_id} if federal_id else {})
    return (
        f"<voteInfo><vote><voteIdentification>{vote_id}</voteIdentification>"
        + (
            f"<mainVoteIdentification>{parent}</mainVoteIdentification>"
            if parent
            else ""
        )
        + "".join(
            f"<otherIdentification><idName>{k}</idName><id>{v}</id></otherIdentification>"
            for k, v in ids.items()
        )
        + f"<pollingDay>2026-06-14</pollingDay><voteSubType>{subtype}</voteSubType>"
        f"<domainOfInfluence><d:domainOfInfluenceType>{level}</d:domainOfInfluenceType>"
        "<d:domainOfInfluenceIdentification>01</d:domainOfInfluenceIdentification></domainOfInfluence>"
        "<voteTitleInformation><language>fr</language><voteTitle>Pont</voteTitle></voteTitleInformation>"
        f"<voteTitleInformation><language>de</language><voteTitle><![CDATA[ {TITLE} ]]></voteTitle><voteTitleShort/>"
        f"</voteTitleInformation></vote>{''.join(circles)}</voteInfo>"
    )


def document(*votes: str) -> str:
    return (
        f'<?xml version="1.0" encoding="UTF-8"?><delivery xmlns="{BASE}vote/1" xmlns:h="{BASE}header/5"'
        f' xmlns:d="{BASE}domain/5"><deliveryHeader><h:messageId>m-1</h:messageId></deliveryHeader>'
        f"<voteBaseDelivery><pollingDay>2026-06-14</pollingDay><numberOfEntries>{len(votes)}</numberOfEntries>"
        f"{''.join(votes)}</voteBaseDelivery></delivery>"
    )


def vote_file(
    file_id: int, text: str | None, sender_id: int = 1, hour: int = 10
) -> dict:
    identifiers = {
        "file_id": file_id,
        "sender_id": sender_id,
        "file_name": f"{file_id}.xml",
    }
    return identifiers | {"received_at": at(1, hour), "file_text": text}


PUBLISHED_VOTES = [
    vote(
        "010",
        "CH",
        1,
        [counting_circle("999"), counting_circle("1000")],
        federal_id="0700",
    ),
    vote(
        "011",
        "CH",
        2,
        [counting_circle("999"), counting_circle("1000")],
        parent="010",
        federal_id="0700",
    ),
    vote(
        "012",
        "CH",
        3,
        [counting_circle("999", 20, 21, 4), counting_circle("1000", 20, 21, 4)],
        parent="010",
        federal_id="700",
    ),
    vote("K1", "CT", 1, [counting_circle("0042", detailed=False)]),
]
MUNICIPAL_VOTE = vote("G1", "MU", 1, [counting_circle("7")])
GOOD = document(*PUBLISHED_VOTES, MUNICIPAL_VOTE)


def _corrupt_municipal_vote(old: str, new: str) -> str:
    """Return the valid document with an error injected into the municipal vote, which is never published."""
    assert old in MUNICIPAL_VOTE
    return document(*PUBLISHED_VOTES, MUNICIPAL_VOTE.replace(old, new))


# Case name -> (file text, validation stage that must reject it, one of the rules it violates).
INVALID_FILE_CASES = {
    "no text": (None, "file", "unreadable"),
    "cut short": (GOOD[:-30], "file", "unreadable"),
    "doctype": (
        GOOD.replace("?>", '?><!DOCTYPE d [<!ENTITY x SYSTEM "file:///x">]>'),
        "file",
        "unreadable",
    ),
    "other version": (GOOD.replace("vote/1", "vote/2"), "file", "root"),
    "other delivery type": (
        GOOD.replace("voteBaseDelivery", "electionDelivery"),
        "file",
        "base_count",
    ),
    "impossible day": (
        GOOD.replace(">2026-06-14<", ">2026-02-30<"),
        "file",
        "polling_day",
    ),
    "wrong entry count": (
        GOOD.replace("Entries>5", "Entries>4"),
        "file",
        "entry_count",
    ),
    "padded entry count": (
        GOOD.replace("Entries>5", "Entries>05"),
        "file",
        "entry_count",
    ),
    "only municipal": (document(MUNICIPAL_VOTE), "file", "no_exported_vote"),
    "no circles": (document(vote("1", "CH", 1, [])), "file", "no_results"),
    "other day": (
        _corrupt_municipal_vote(">2026-06-14<", ">2026-06-15<"),
        "file",
        "vote_day",
    ),
    "vote twice": (_corrupt_municipal_vote(">G1<", ">K1<"), "file", "repeated_vote"),
    "id twice": (
        _corrupt_municipal_vote(
            "</vote>", "<voteIdentification>G1</voteIdentification></vote>"
        ),
        "file",
        "repeated_vote",
    ),
    "circle twice": (
        _corrupt_municipal_vote("</voteInfo>", counting_circle("7") + "</voteInfo>"),
        "file",
        "repeated_circle",
    ),
    "padded id": (_corrupt_municipal_vote(">G1<", ">G1 <"), "file", "padded_id"),
    "no result": (_corrupt_municipal_vote("resultData", "other"), "file", "structure"),
    "no German title": (
        _corrupt_municipal_vote(">de<", ">it<"),
        "file",
        "german_title",
    ),
    "two German titles": (
        _corrupt_municipal_vote(">fr<", ">de<"),
        "file",
        "german_title",
    ),
    "two federal ids": (GOOD.replace("idKanton", "idBund"), "file", "federal_id"),
    "no parent": (
        _corrupt_municipal_vote("SubType>1", "SubType>2"),
        "parents",
        "missing",
    ),
    "own parent": (
        document(*PUBLISHED_VOTES, vote("G1", "MU", 2, [counting_circle("7")], "G1")),
        "parents",
        "self",
    ),
    "unknown parent": (
        document(*PUBLISHED_VOTES, vote("G1", "MU", 2, [counting_circle("7")], "10")),
        "parents",
        "unknown",
    ),
    "parent no proposal": (
        document(*PUBLISHED_VOTES, vote("G1", "MU", 3, [counting_circle("7")], "011")),
        "parents",
        "not_proposal",
    ),
    "two ids": (
        _corrupt_municipal_vote(
            "<pollingDay>", "<voteIdentification>x</voteIdentification><pollingDay>"
        ),
        "fields",
        "repeated",
    ),
    "two counts": (
        _corrupt_municipal_vote(
            "</resultData>", "<countOfNoVotes>1</countOfNoVotes></resultData>"
        ),
        "fields",
        "repeated",
    ),
    "subtotal twice": (
        _corrupt_municipal_vote("<sex> 2 <", "<sex>1<"),
        "fields",
        "repeated",
    ),
    "missing count": (
        _corrupt_municipal_vote("Total>80", "Total>"),
        "fields",
        "missing",
    ),
    "negative count": (
        _corrupt_municipal_vote("Total>80", "Total>-80"),
        "fields",
        "invalid",
    ),
    "fractional count": (
        _corrupt_municipal_vote("Total>80", "Total>80.0"),
        "fields",
        "invalid",
    ),
    "huge count": (
        _corrupt_municipal_vote("Total>80", "Total>10000000"),
        "fields",
        "invalid",
    ),
    "impossible instant": (
        _corrupt_municipal_vote("06-14T13", "02-30T13"),
        "fields",
        "invalid",
    ),
    "offset too large": (
        _corrupt_municipal_vote("+02:00", "+18:01"),
        "fields",
        "invalid",
    ),
    "unknown subtype": (
        _corrupt_municipal_vote("SubType>1", "SubType>4"),
        "fields",
        "invalid",
    ),
    "unknown level": (
        _corrupt_municipal_vote(
            "d:domainOfInfluenceType>MU", "d:domainOfInfluenceType>BZ"
        ),
        "fields",
        "invalid",
    ),
    "district circle": (
        _corrupt_municipal_vote(
            "<domainOfInfluenceType>MU", "<domainOfInfluenceType>BZ"
        ),
        "fields",
        "invalid",
    ),
    "ballots do not add up": (
        _corrupt_municipal_vote("EmptyVotes>3", "EmptyVotes>4"),
        "balance",
        "ballots",
    ),
    "answers do not add up": (
        _corrupt_municipal_vote("NoVotes>15", "NoVotes>14"),
        "balance",
        "answers",
    ),
    "turnout too high": (
        _corrupt_municipal_vote("62.50", "100.00000000000000000001"),
        "balance",
        "turnout",
    ),
}

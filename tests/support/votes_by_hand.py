"""Plain Python reference implementations of the vote jobs, processing one file at a time."""

import re
import xml.etree.ElementTree as ET
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

NAMESPACES = {
    "": "http://standards.example/xmlns/vote/1",
    "h": "http://standards.example/xmlns/header/5",
    "d": "http://standards.example/xmlns/domain/5",
}
LEVEL_PATH = "vote/domainOfInfluence/d:domainOfInfluenceType"
COUNT_PATHS = {
    "stimmberechtigte": "countOfVotersInformation/countOfVotersTotal",
    "stimmrechtsausweise_urne": "votingCardInformationType/countOfVotingCardsReceivedInBallotbox",
    "stimmrechtsausweise_brieflich": "votingCardInformationType/countOfVotingCardsReceivedByMail",
    "stimmzettel_eingegangen": "receivedVotes",
    "stimmzettel_ungueltig": "receivedInvalidVotes",
    "stimmzettel_leer": "receivedEmptyVotes",
    "stimmzettel_gueltig": "receivedValidVotes",
    "yes_votes": "countOfYesVotes",
    "no_votes": "countOfNoVotes",
    "stimmen_ohne_antwort": "countOfVotesWithoutAnswer",
}
SUBTOTALS = {
    "stimmberechtigte_schweizer": ("resident", "voterType", "1", "sex"),
    "stimmberechtigte_auslandschweizer": ("abroad", "voterType", "2", "sex"),
    "stimmberechtigte_maennlich": ("male", "sex", "1", "voterType"),
    "stimmberechtigte_weiblich": ("female", "sex", "2", "voterType"),
}
OPTIONAL_FIELD_PATTERN = "hauptgeschaeft_id|bund_id|kurztitel|stimmberechtigte_.*|stimmrechts.*|stimmen_ohne.*|.*_prozent|.*_am"
CODES = {
    "ebene_code": ["CH", "CT", "MU"],
    "geschaeftstyp_code": ["1", "2", "3"],
    "auszaehlkreis_code": ["MU"],
    "fully_counted_code": ["true", "false", "1", "0"],
}


def find(element, path):
    return element.findall(path, NAMESPACES)


def first(elements):
    return ((elements[0].text or "").strip(" \t\r\n\f") or None) if elements else None


def value(element, path):
    return first(find(element, path))


def try_parse(text, pattern, convert):
    try:
        return (
            convert(text)
            if text is not None and re.fullmatch(pattern, text, re.ASCII)
            else None
        )
    except ValueError:
        return None


def count(text):
    return try_parse(text, r"0*\d{1,7}", int)


def day(text):
    return try_parse(text, r"\d{4}-\d\d-\d\d", date.fromisoformat)


def percentage(text):
    return try_parse(text, r"\d+(\.\d+)?", float)


def instant(text):
    timestamp = try_parse(
        text,
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:[0-5]\d)",
        datetime.fromisoformat,
    )
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp and abs(timestamp.utcoffset().total_seconds()) <= 18 * 3600
        else None
    )


PARSERS = dict.fromkeys([*COUNT_PATHS, *SUBTOTALS], count) | {
    "stimmbeteiligung_prozent": percentage,
    "freigegeben_am": instant,
    "gesperrt_am": instant,
}


def find_by_child_value(element, path, child_path, expected_value):
    return [
        node
        for node in find(element, path)
        if value(node, child_path) == expected_value
    ]


def find_marginal_subtotals(circle, name):
    _, dimension, code, other_dimension = SUBTOTALS[name]
    entries = find_by_child_value(
        circle, "resultData/countOfVotersInformation/subtotalInfo", dimension, code
    )
    return [entry for entry in entries if not find(entry, other_dimension)]


def find_field_elements(info, circle):
    def find_children(parents, path):
        return [child for parent in parents for child in find(parent, path)]

    titles = find_by_child_value(info, "vote/voteTitleInformation", "language", "de")
    return {
        "geschaeft_id": find(info, "vote/voteIdentification"),
        "hauptgeschaeft_id": find(info, "vote/mainVoteIdentification"),
        "bund_id": find_children(
            find_by_child_value(info, "vote/otherIdentification", "idName", "idBund"),
            "id",
        ),
        "ebene_code": find(info, LEVEL_PATH),
        "einflussbereich_id": find(
            info, "vote/domainOfInfluence/d:domainOfInfluenceIdentification"
        ),
        "titel": find_children(titles, "voteTitle"),
        "kurztitel": find_children(titles, "voteTitleShort"),
        "geschaeftstyp_code": find(info, "vote/voteSubType"),
        "auszaehlkreis_code": find(circle, "countingCircle/domainOfInfluenceType"),
        "gemeinde_bfs_nr": find(circle, "countingCircle/countingCircleId"),
        "gemeinde_name": find(circle, "countingCircle/countingCircleName"),
        "fully_counted_code": find(circle, "resultData/fullyCountedTrue"),
        "freigegeben_am": find(circle, "resultData/releasedTimeStamp"),
        "gesperrt_am": find(circle, "resultData/lockoutTimeStamp"),
        "stimmbeteiligung_prozent": find(circle, "resultData/voterTurnout"),
        **{
            name: find(circle, f"resultData/{path}")
            for name, path in COUNT_PATHS.items()
        },
        **{
            name: find_children(find_marginal_subtotals(circle, name), "countOfVoters")
            for name in SUBTOTALS
        },
    }


def find_file_violations(root):
    bases = find(root, "voteBaseDelivery")
    if len(bases) != 1:
        return ["base_count"]
    base = bases[0]
    infos, votes, circles = (
        find(base, f"voteInfo{path}") for path in ("", "/vote", "/countingCircleInfo")
    )
    circle_id_path = "countingCircleInfo/countingCircle/countingCircleId"

    def has_duplicates(elements):
        return len({element.text or "" for element in elements}) < len(elements)

    id_paths = [
        "vote/voteIdentification",
        "vote/mainVoteIdentification",
        circle_id_path,
    ]
    ids = [
        element.text or ""
        for path in id_paths
        for element in find(base, f"voteInfo/{path}")
    ]
    rules = {
        "polling_day": len(find(base, "pollingDay")) != 1
        or not day(value(base, "pollingDay")),
        "entry_count": len(find(base, "numberOfEntries")) != 1
        or try_parse(value(base, "numberOfEntries"), r"[1-9]\d{0,2}", int)
        != len(infos),
        "no_results": not circles,
        "no_exported_vote": not any(
            value(info, LEVEL_PATH) in ("CH", "CT") for info in infos
        ),
        "vote_day": any(
            (value(vote, "pollingDay") or 0) != value(base, "pollingDay")
            for vote in votes
        ),
        "repeated_vote": has_duplicates(find(base, "voteInfo/vote/voteIdentification")),
        "repeated_circle": any(
            has_duplicates(find(info, circle_id_path)) for info in infos
        ),
        "padded_id": any(
            text != re.sub("[ \t\r\n]+", " ", text).strip(" ") for text in ids
        ),
        "structure": any(
            len(find(info, "vote")) != 1 or not find(info, "countingCircleInfo")
            for info in infos
        )
        or any(
            len(find(circle, name)) != 1
            for circle in circles
            for name in ("countingCircle", "resultData")
        ),
        "german_title": any(
            len(find_by_child_value(vote, "voteTitleInformation", "language", "de"))
            != 1
            for vote in votes
        ),
        "federal_id": any(
            len(find_by_child_value(vote, "otherIdentification", "idName", "idBund"))
            > 1
            for vote in votes
        ),
    }
    return [rule for rule, violated in rules.items() if violated]


def find_parent_violation(vote, votes):
    vote_id, parent_id, subtype = vote
    if parent_id is None:
        return "missing" if subtype in ("2", "3") else None
    if parent_id == vote_id:
        return "self"
    parent_subtypes = [candidate[2] for candidate in votes if candidate[0] == parent_id]
    return (
        "unknown"
        if not parent_subtypes
        else None if "1" in parent_subtypes else "not_proposal"
    )


def find_field_violation(name, elements, circle):
    text = first(elements)
    if len(elements) > 1 or (
        name in SUBTOTALS and len(find_marginal_subtotals(circle, name)) > 1
    ):
        return "repeated"
    if text is None:
        return None if re.fullmatch(OPTIONAL_FIELD_PATTERN, name) else "missing"
    if name == "gemeinde_bfs_nr":
        return None if re.fullmatch("[0-9]+", text) else "invalid"
    return (
        "invalid"
        if PARSERS.get(name, str)(text) is None or text not in CODES.get(name, [text])
        else None
    )


def find_balance_violations(raw_fields):
    operands_by_rule = {
        "ballots": [
            raw_fields[f"stimmzettel_{name}"]
            for name in ("eingegangen", "ungueltig", "leer", "gueltig")
        ],
        "answers": [
            *map(raw_fields.get, ["stimmzettel_gueltig", "yes_votes", "no_votes"]),
            raw_fields["stimmen_ohne_antwort"] or "0",
        ],
    }
    for rule, operands in operands_by_rule.items():
        total, *parts = counts = [count(text) for text in operands]
        if None not in counts and total != sum(parts):
            yield {"rule": rule, "difference": total - sum(parts)}
    if (
        percentage(raw_fields["stimmbeteiligung_prozent"])
        and Decimal(raw_fields["stimmbeteiligung_prozent"]) > 100
    ):
        yield {"rule": "turnout", "difference": None}


def validate_circle(results, key, polling_day, info, circle):
    elements = find_field_elements(info, circle)
    raw_fields = {name: first(matches) for name, matches in elements.items()}
    results["flatten_vote_results"].append(key | raw_fields)
    entries = find(circle, "resultData/countOfVotersInformation/subtotalInfo")
    subtotals = {
        alias: count(raw_fields[name]) for name, (alias, *_) in SUBTOTALS.items()
    }
    subtotals["cross_cells"] = sum(
        bool(find(entry, "sex") and find(entry, "voterType")) for entry in entries
    )
    subtotals["ambiguous"] = any(
        len(find_marginal_subtotals(circle, name)) > 1 for name in SUBTOTALS
    )
    results["pick_voter_subtotals"].append(key | subtotals)
    for name, matches in elements.items():
        if rule := find_field_violation(name, matches, circle):
            results["check_vote_fields"].append(
                key
                | {"field_name": name, "rule": rule, "field_value": raw_fields[name]}
            )
    results["check_ballot_balance"] += [
        key | violation for violation in find_balance_violations(raw_fields)
    ]
    raw_fields["abstimmungstag"] = polling_day
    typed_fields = {
        name: parse(raw_fields[name])
        for name, parse in (PARSERS | {"abstimmungstag": day}).items()
    }
    failed_count = sum(
        raw_fields[name] is not None and typed_fields[name] is None
        for name in typed_fields
    )
    ids = {name: raw_fields[name] for name in ("geschaeft_id", "gemeinde_bfs_nr")}
    results["type_vote_results"].append(
        key | ids | typed_fields | {"failed_fields": failed_count}
    )
    results["circles"].append(raw_fields | typed_fields)


def examine(file):
    """Return one file's expected rows for each per-file job, keyed by job name."""
    results, key, text = (
        defaultdict(list),
        {"file_id": file["file_id"]},
        file["file_text"],
    )
    header_paths = {
        "message_id": "deliveryHeader/h:messageId",
        "message_date": "deliveryHeader/h:messageDate",
        "test_flag": "deliveryHeader/h:testDeliveryFlag",
        "polling_day": "voteBaseDelivery/pollingDay",
        "declared_entries": "voteBaseDelivery/numberOfEntries",
    }
    count_columns = ["base_count", "vote_count", "circle_count", "exported_votes"]
    try:
        root = ET.fromstring("" if text is None or "<!DOCTYPE" in text else text)
    except ET.ParseError:
        root = None
    if root is None or root.tag != f"{{{NAMESPACES['']}}}delivery":
        results["scan_vote_headers"].append(
            key | {"readable": False} | dict.fromkeys([*header_paths, *count_columns])
        )
        results["check_vote_files"].append(
            key | {"rule": "unreadable" if root is None else "root"}
        )
        return results

    infos = find(root, "voteBaseDelivery/voteInfo")
    header = {name: value(root, path) for name, path in header_paths.items()}
    circles = find(root, "voteBaseDelivery/voteInfo/countingCircleInfo")
    groups = [
        find(root, "voteBaseDelivery"),
        infos,
        circles,
        [i for i in infos if value(i, LEVEL_PATH) in ("CH", "CT")],
    ]
    results["scan_vote_headers"].append(
        key | {"readable": True} | header | dict(zip(count_columns, map(len, groups)))
    )
    results["check_vote_files"] = [
        key | {"rule": rule} for rule in find_file_violations(root)
    ]

    federal_nodes = find_by_child_value(
        root, "voteBaseDelivery/voteInfo/vote/otherIdentification", "idName", "idBund"
    )
    federal_ids = [text for node in federal_nodes if (text := value(node, "id"))]
    if duplicates := [
        text for index, text in enumerate(federal_ids) if text in federal_ids[:index]
    ]:
        warning = {
            "message_id": header["message_id"],
            "first_repeated_id": duplicates[0],
            "repeats": len(duplicates),
        }
        results["repeated_federal_ids"].append(key | warning)

    tags = ("voteIdentification", "mainVoteIdentification", "voteSubType")
    votes = [tuple(value(info, f"vote/{name}") for name in tags) for info in infos]
    for vote_no, (info, vote) in enumerate(zip(infos, votes), 1):
        if problem := find_parent_violation(vote, votes):
            violation = {
                "vote_no": vote_no,
                "vote_id": vote[0],
                "parent_id": vote[1],
                "problem": problem,
            }
            results["check_parent_votes"].append(key | violation)
        for circle_no, circle in enumerate(find(info, "countingCircleInfo"), 1):
            validate_circle(
                results,
                key | {"vote_no": vote_no, "circle_no": circle_no},
                header["polling_day"],
                info,
                circle,
            )
    return results


def to_published_row(sender_id, circle):
    row = {
        name: field_value
        for name, field_value in circle.items()
        if not name.endswith(("_code", "_votes"))
    }
    answers = [circle["yes_votes"], circle["no_votes"], None, None]
    columns = [
        "ja_stimmen",
        "nein_stimmen",
        "stichfrage_hauptvorlage_stimmen",
        "stichfrage_gegenvorschlag_stimmen",
    ]
    subtype = int(circle["geschaeftstyp_code"])
    return row | {
        "sender_id": sender_id,
        "geschaeftsgruppe_id": circle["hauptgeschaeft_id"] or circle["geschaeft_id"],
        "ebene": "bund" if circle["ebene_code"] == "CH" else "kanton",
        "geschaeftstyp": ["vorlage", "gegenvorschlag", "stichfrage"][subtype - 1],
        "vollstaendig_ausgezaehlt": is_counted(circle),
        **dict(zip(columns, answers[2:] + answers[:2] if subtype == 3 else answers)),
    }


def is_counted(circle):
    return circle["fully_counted_code"] in ("true", "1")


def get_circle_metrics(circle):
    return (
        circle["stimmzettel_eingegangen"],
        circle["yes_votes"],
        circle["no_votes"],
        is_counted(circle),
    )


def changes(previous, current):
    old, new = (
        {
            (c["geschaeft_id"], c["gemeinde_bfs_nr"]): get_circle_metrics(c)
            for c in f["circles"]
        }
        for f in (previous, current)
    )
    for key in old.keys() | new.keys():
        if old.get(key) != new.get(key):
            change_type = (
                "added" if key not in old else "removed" if key not in new else None
            )
            deltas = (
                after - before
                for after, before in zip(new.get(key, [0] * 3), old.get(key, [0] * 3))
            )
            yield {
                "file_id": current["file_id"],
                "previous_file_id": previous["file_id"],
                "change": change_type or ("corrected" if old[key][3] else "progress"),
                **dict(zip(["geschaeft_id", "gemeinde_bfs_nr"], key)),
                **dict(zip(["ballots_change", "yes_change", "no_change"], deltas)),
            }


def validate_dataset(rows):
    limits = {
        "titel": 500,
        "kurztitel": 200,
        "gemeinde_bfs_nr": 10,
        "gemeinde_name": 100,
    }
    limits |= dict.fromkeys(
        ["geschaeft_id", "hauptgeschaeft_id", "geschaeftsgruppe_id"], 50
    )
    too_long = sum(
        any(
            isinstance(v, str) and len(v) > limits.get(name, 20)
            for name, v in row.items()
        )
        for row in rows
    )
    out_of_range = sum(
        any(
            isinstance(v, int) and v > 999_999
            for n, v in row.items()
            if n != "sender_id"
        )
        for row in rows
    )
    counts = {
        "object_count": len(rows),
        "too_long": too_long,
        "out_of_range": out_of_range,
    }
    return counts | {"published": not too_long and not out_of_range}


def compute_live_totals(file):
    for vote_id in {circle["geschaeft_id"] for circle in file["circles"]}:
        metrics = [
            get_circle_metrics(circle)
            for circle in file["circles"]
            if circle["geschaeft_id"] == vote_id
        ]
        totals = dict(
            zip(
                ["ballots", "yes_votes", "no_votes", "counted"], map(sum, zip(*metrics))
            )
        )
        yield {
            "geschaeft_id": vote_id,
            "file_id": file["file_id"],
            "municipalities": len(metrics),
        } | totals


def merge_polling_days(archive, converted):
    old, new = defaultdict(dict), defaultdict(dict)
    for partitions, rows in ((old, archive), (new, converted)):
        for row in rows:
            partitions[row["sender_id"], row["abstimmungstag"]][
                row["geschaeft_id"], row["gemeinde_bfs_nr"]
            ] = row
    for key in old.keys() | new.keys():
        rows = list((new.get(key) or old[key]).values())
        yield {
            **dict(zip(["sender_id", "abstimmungstag"], key)),
            "action": (
                "kept" if key not in new else "replaced" if key in old else "added"
            ),
            "old_rows": len(old.get(key, [])),
            "result_rows": len(rows),
            "votes": len({row["geschaeft_id"] for row in rows}),
            "unfinished_rows": sum(not row["vollstaendig_ausgezaehlt"] for row in rows),
            "ballots": sum(row["stimmzettel_eingegangen"] for row in rows),
        }


def compute_vote_results(
    files: list[dict], archive: list[dict]
) -> dict[str, list[dict]]:
    """Return the expected rows of every job that reads vote files, keyed by job name."""
    validation_jobs = {
        "file": "check_vote_files",
        "parents": "check_parent_votes",
        "fields": "check_vote_fields",
        "balance": "check_ballot_balance",
    }
    results = defaultdict(list)
    accepted = defaultdict(list)
    for file in sorted(files, key=lambda file: (file["received_at"], file["file_id"])):
        file_results = examine(file)
        for job, rows in file_results.items():
            results[job] += rows
        failed_stage = next(
            (stage for stage, job in validation_jobs.items() if file_results[job]), None
        )
        verdict = {
            "file_id": file["file_id"],
            "sender_id": file["sender_id"],
            "verdict": failed_stage or "superseded",
        }
        verdict |= dict.fromkeys(["polling_day", "result_rows", "dropped_rows"])
        results["vote_file_verdicts"].append(verdict)
        if not failed_stage:
            circles = [
                circle
                for circle in file_results["circles"]
                if circle["ebene_code"] != "MU"
            ]
            verdict |= {
                "polling_day": circles[0]["abstimmungstag"],
                "result_rows": len(circles),
            }
            verdict["dropped_rows"] = len(file_results["circles"]) - len(circles)
            accepted[file["sender_id"], verdict["polling_day"]].append(
                file | {"circles": circles, "verdict": verdict}
            )
    for (sender_id, polling_day), history in accepted.items():
        key, latest = {"sender_id": sender_id, "abstimmungstag": polling_day}, history[
            -1
        ]
        latest["verdict"]["verdict"] = "current"
        rows = [to_published_row(sender_id, circle) for circle in latest["circles"]]
        results["convert_vote_files"] += rows
        results["publish_vote_dataset"].append(key | validate_dataset(rows))
        results["stream_vote_files"] += [
            key | totals for totals in compute_live_totals(latest)
        ]
        for previous, current in zip(history, history[1:]):
            results["vote_redelivery_changes"] += changes(previous, current)
    results["upsert_vote_archive"] = list(
        merge_polling_days(archive, results["convert_vote_files"])
    )
    return results

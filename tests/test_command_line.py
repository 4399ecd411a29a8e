"""Test the CLI on a synthetic portal's raw files, without prebuilt tables."""

import json

import pytest

from gazette.cli import build_parser, main
from gazette.jobs import JOBS
from gazette.sources.vote_files import ECH_NAMESPACES, NAMESPACES
from tests.support import builders as build
from tests.support import vote_xml

OFFICES_XML = """<transfer><datasection><Office>
    <Office.Office><identifier>stats</identifier><name>Statistics</name></Office.Office>
</Office></datasection></transfer>"""


def run(base_dir, job: str, *flags: str, **paths: str) -> int:
    return main(
        [
            job,
            *flags,
            *(
                f"--{option.replace('_', '-')}={base_dir / path}"
                for option, path in paths.items()
            ),
        ]
    )


@pytest.mark.parametrize("name", JOBS)
def test_job_help_includes_docstring(name, capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args([name, "--help"])
    assert JOBS[name].__doc__.split()[0] in capsys.readouterr().out


def test_fail_if_condition_sets_exit_code(spark, tmp_path):
    build.write_tables(
        tmp_path / "in", datasheets=[build.sheet("x.a", creator_ref="closed")]
    )
    assert run(tmp_path, "check_creator_refs", "--fail-if=NOT known", input="in") == 1
    assert (
        run(
            tmp_path,
            "check_creator_refs",
            "--fail-if=publication_status = 'draft'",
            input="in",
        )
        == 0
    )


def test_converts_vote_files_with_ech_namespaces(spark, tmp_path):
    text = vote_xml.GOOD
    for prefix, namespace in NAMESPACES.items():
        text = text.replace(namespace, ECH_NAMESPACES[prefix])
    build.write_file(tmp_path / "in/11/final.xml", text)
    run(
        tmp_path,
        "convert_vote_files",
        "--ech",
        vote_folder="in",
        output="out put",
        result="result",
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 7
    assert (
        tmp_path / "out put/results/11/abstimmungsresultate_2026-06-14.csv"
    ).is_file()

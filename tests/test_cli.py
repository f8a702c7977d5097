from __future__ import annotations

from pathlib import Path

import pytest

from stagetrail.catalog import QUERIES
from stagetrail.cli import STREAM_JOBS, main
from stagetrail.plans.csv_load import get_line_outcomes, load_exports
from stagetrail.session import overridden
from stagetrail.sources import raw
from stagetrail.sources.exports import read_export_lines
from tests.samples import (
    make_application,
    append_input_file,
    make_event,
    make_product,
    write_tables,
)

# Synthetic CSV exports. The reordered and extra columns and the truncated last event are deliberate.
EXPORTS = {
    "applications": """\
application_id,applicant_id,channel,product_type,requested_amount,created_at,"attributes",batch
a,p1,web,Bike_Loan,1200.50,2025-05-01T09:00:00,"{""tags"": [""x"", ""y""]}",7
""",
    "status-events": """\
event_id,application_id,status,status_at,decision_outcome,decline_reason_code,event_source
e1,a,SUBMITTED,2025-05-01T09:00:00,,,portal
e2,a,withdrawn,2025-05-02T09:00:00,,,portal
e3,a,FUNDED,2025-05
""",
    "products": "\ufeffproduct_type,product_name,product_category,min_amount,max_amount,is_active"
    '\r\nbike_loan,"Bikes, new",unsecured,100,5000,TRUE\r\n',
}


@pytest.fixture
def folders(tmp_path, warehouse) -> list[str]:
    tables = {
        raw.APPLICATIONS: [make_application("a")],
        raw.STATUS_EVENTS: [make_event("a", "SUBMITTED", "05-01")],
        raw.PRODUCTS: [make_product()],
    }
    return ["--input", write_tables(tmp_path, tables), "--output", warehouse.root]


def test_warehouse_commands_end_to_end(tmp_path, warehouse, folders, capsys):
    def read_fact_row():
        return warehouse.model("fct_applications").read().first()

    assert main(["build", *folders, "--run-at", "2025-05-02"]) == 0
    assert main(["check", *folders]) == 0
    assert main(["sweep", "--output", warehouse.root]) == 0
    assert read_fact_row().is_stale

    append_input_file(
        tmp_path,
        raw.STATUS_EVENTS,
        [make_event("a", "DECISIONED", "05-03", "DECLINED")],
    )
    assert main(["refresh", *folders, "--gated"]) == 1
    assert (
        "decline_without_reason" in capsys.readouterr().err
        and not read_fact_row().is_declined
    )
    assert main(["refresh", *folders, "--lookback-days", "0.5"]) == 0
    assert main(["compact", "--output", warehouse.root]) == 0
    assert (
        read_fact_row().is_declined
        and len(warehouse.model("fct_applications").folders()) == 1
    )
    assert main(["check", *folders, "--layer", "marts"]) == 1
    assert "decline_without_reason" in capsys.readouterr().out

    assert (
        main(["report", "--output", warehouse.root, "decline_reasons_breakdown"]) == 0
    )
    assert main(["catch-up", *folders]) == 0
    assert main(["query", *folders, "journey_paths"]) == 0
    append_input_file(
        tmp_path, raw.STATUS_EVENTS, [make_event("a", " just landed", "05-04")]
    )
    for table, expected_text in {
        "decline_reasons_breakdown": "100.0",
        "fct_corrected_applications": "person-a",
        "journey_paths": "SUBMITTED>DECISIONED",
        "stg_events": "JUST LANDED",
    }.items():
        capsys.readouterr()
        assert main(["sql", "--output", warehouse.root, f"select * from {table}"]) == 0
        assert expected_text in capsys.readouterr().out


@pytest.mark.parametrize("job", STREAM_JOBS)
def test_streaming_job_runs_to_completion(warehouse, folders, job):
    assert main(["stream", job, *folders]) == 0
    assert warehouse.tables()


def test_load_csv_builds_validated_marts(tmp_path, warehouse):
    options = []
    for name, text in EXPORTS.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
        options += [f"--{name}", str(tmp_path / f"{name}.csv")]
    assert main(["load-csv", *options, "--output", warehouse.root]) == 0
    (fact_row,) = warehouse.model("fct_applications").read().collect()
    assert (fact_row.product_name, fact_row.current_status) == (
        "Bikes, new",
        "WITHDRAWN",
    )
    raw_row = warehouse.table("raw", "applications").read().first()
    assert raw_row.attributes == '{"tags": ["x", "y"]}'
    (rejected_row,) = warehouse.table("raw", "rejected_lines").read().collect()
    assert (rejected_row.line_no, rejected_row.problem) == (4, "wrong_field_count")


def test_load_rejects_only_files_with_missing_or_duplicate_columns(
    spark, tmp_path, warehouse
):
    valid_csv = EXPORTS["products"]
    files = {
        "a": valid_csv,
        "b": valid_csv.replace("max_amount", "min_amount"),
        "c": 'x"y\nline',
    }
    (export_dir := tmp_path / "exports").mkdir()
    for name, text in files.items():
        (export_dir / name).write_bytes(text.encode())
    lines_df = read_export_lines(spark, {"products": str(export_dir)})
    result = load_exports(lines_df, warehouse, ["products"], by_header=True)
    outcomes = {
        row.file_name[-1]: row.outcome for row in get_line_outcomes(result).collect()
    }
    assert outcomes == {"a": "LOADED", "b": "FILE_REFUSED", "c": "FILE_REFUSED"}
    invalid_columns = {
        row.file_name[-1]: row.faulty_names for row in result.refused_files.collect()
    }
    assert (
        invalid_columns["b"] == "min_amount,max_amount"
        and invalid_columns["c"].count(",") == 5
    )


def test_options_are_applied_or_rejected_as_unsupported(
    tmp_path, warehouse, folders, capsys
):
    def is_stale(*options: str) -> bool:
        assert main(["query", *folders, "in_flight_applications", *options]) == 0
        return (
            warehouse.table("reports", "in_flight_applications").read().first().is_stale
        )

    assert (
        is_stale()
        and not is_stale("--stale-days", "100")
        and not is_stale("--run-at", "2025-05-02")
    )
    for command in (["query", "in_flight_applications"], ["stream", "dedupe"]):
        assert main([*command, *folders, "--funnel", "with-offer"]) == 2
        assert "--funnel" in capsys.readouterr().err
    with pytest.raises(SystemExit):
        main(["compact", "--output", warehouse.root, "--stale-days", "1"])

    append_input_file(
        tmp_path, raw.STATUS_EVENTS, [make_event("a", "OFFER_PRESENTED", "05-02")]
    )
    assert main(["stream", "counts", *folders, "--funnel", "with-offer"]) == 0
    assert warehouse.table("live", "funnel_counts").read().count() == 2


def test_line_numbers_are_preserved_across_file_splits(as_if_large, tmp_path):
    for name in ("a", "b"):
        (tmp_path / f"{name}.csv").write_text(
            "".join(f"{name}{n}\n" for n in range(1, 201))
        )
    with overridden(as_if_large, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = sorted(
            read_export_lines(as_if_large, {"products": str(tmp_path)}).collect()
        )
    assert [(row.line_no, row.line_text) for row in lines] == [
        (n, f"{name}{n}") for name in ("a", "b") for n in range(1, 201)
    ]


def test_list_command_prints_all_queries(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_documents_all_queries():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"- `{name}`: " not in readme] == []

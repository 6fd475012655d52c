"""Small test datasets. All people, charges and corrupted lines are synthetic."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from evenhand.plans.screenings import PRIVILEGED, UNPRIVILEGED
from evenhand.sources.tables import SCHEMAS

U, P = UNPRIVILEGED, PRIVILEGED
START = datetime(2021, 1, 4)

HEADER = (
    "id,name,screening_date,sex,age,race,juv_fel_count,decile_score,juv_misd_count,"
    "juv_other_count,priors_count,c_charge_degree,c_charge_desc,decile_score,score_text,"
    "two_year_recid"
)


def make_df(spark, rows, schema: str):
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Create an Arrow table from rows using the named table's declared schema."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    )


def append_to_tables(folder: Path, **tables: list[dict]) -> str:
    """Append one Parquet file to each named table and return the data directory."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(name, rows), part_path)
    return str(folder)


def load(data_dir: Path | str, name: str = "screenings") -> list[dict]:
    """Read a table's rows without Spark."""
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def make_screening(screening_id: int, race=U, label=0, score=3, **overrides) -> dict:
    """Build a screening row with valid defaults and optional column overrides."""
    return {
        "screening_id": screening_id,
        "person_id": screening_id,
        "agency_id": 1,
        "screened_at": START,
        "filed_at": START,
        "sex": "Male",
        "age": 30,
        "race": race,
        "juv_fel_count": 0,
        "juv_misd_count": 0,
        "juv_other_count": 0,
        "priors_count": 0,
        "c_charge_degree": "F",
        "c_charge_desc": "Theft",
        "raw_score": 0.0,
        "decile_score": score,
        "two_year_recid": label,
    } | overrides


def make_outcome_report(
    report_id: int, screening_id: int, label=None, day=0, year=2022, erase=False
) -> dict:
    """Build an outcome report dated ``day`` days after ``START`` and filed in ``year``."""
    return {
        "report_id": report_id,
        "screening_id": screening_id,
        "reported_at": START + timedelta(days=day),
        "filed_at": datetime(year, 6, 1),
        "expunged": erase,
        "two_year_recid": label,
    }


def make_export_file(
    file_id: int, content: str | None, agency_id: int | None = 1
) -> dict:
    """Build an ``export_files`` row for a downloaded CSV file."""
    return {
        "file_id": file_id,
        "agency_id": agency_id,
        "file_name": "scores.csv",
        "fetched_at": START,
        "content": content,
    }


def record(
    race=U, label="1", score="7", name="Ann", sex="Male", age="30", charge="Theft"
) -> str:
    """Build a CSV line with the 16 fields in ``HEADER``."""
    return f"1,{name},2021-01-04,{sex},{age},{race},0,{score},0,0,2,F,{charge},1,Low,{label}"


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables with nulls, ties, duplicates, skewed keys and boundary values."""
    rng = random.Random(7)
    screenings = _make_edge_case_screenings(rng)
    return {
        "screenings": screenings,
        "predictions": _make_edge_case_predictions(rng, screenings),
        "outcome_reports": _make_edge_case_reports(rng),
        "export_files": _make_edge_case_exports(),
        "agencies": [
            {
                "agency_id": 1,
                "agency_name": "A",
                "district": "Nørd",
                "local_threshold": 7,
            },
            {
                "agency_id": 2,
                "agency_name": "A",
                "district": "Nørd",
                "local_threshold": None,
            },
            {
                "agency_id": 3,
                "agency_name": "C",
                "district": None,
                "local_threshold": 4,
            },
            {
                "agency_id": 99,
                "agency_name": "Idle",
                "district": "Sud",
                "local_threshold": 8,
            },
        ],
        "audit_specs": _make_edge_case_requests(),
        "documents": [
            {
                "doc_id": doc_id,
                "lang": rng.choice(["en", "de", "es", "fr", "EN", None]),
                "n_chars": rng.choice([None, 0, 1499, 1500, 9000]),
            }
            for doc_id in range(80)
        ],
        "labels": [
            {"doc_id": doc_id, "quality": rng.choice([0, 1, 1, 2, None])}
            for doc_id in range(20, 99)
        ],
        "score_edits": [
            {
                "edit_id": edit_id,
                "screening_id": rng.choice([4, rng.randrange(950)]),
                "edited_at": START + timedelta(days=rng.randrange(3)),
                "old_score": rng.choice([None, *range(-1, 12)]),
            }
            for edit_id in range(400)
        ],
    }


def make_empty_tables() -> dict[str, list[dict]]:
    """Return an empty row list for every table."""
    return {name: [] for name in SCHEMAS}


def make_one_sided_tables() -> dict[str, list[dict]]:
    """Build tables with same-score true negatives in one group, one unlabelled row in the other."""
    screenings = [make_screening(screening_id, P) for screening_id in range(1, 8)]
    screenings.append(
        make_screening(8, U, label=None, score=None, raw_score=None, screened_at=None)
    )
    exports = [make_export_file(1, f"{HEADER}\n{record(P, '0', '1')}")]
    return make_edge_case_tables() | {
        "screenings": screenings,
        "export_files": exports,
        "labels": [],
    }


def _make_edge_case_screenings(rng: random.Random) -> list[dict]:
    def maybe_inject_edge_case(default, *edge_cases):
        return rng.choice([None, *edge_cases]) if rng.random() < 0.07 else default

    rows = []
    for screening_id in range(1, 901):
        race = rng.choice([U, U, P, P, "Hispanic"])
        label = rng.choice([0, 0, 1])
        risk = rng.gauss(label + 0.6 * (race == U) - 0.7, 1)
        screened_at = START + timedelta(days=rng.choice([rng.randrange(800), 361, 362]))
        delay = timedelta(
            days=rng.choice([0, 0, 7, 7, -1, 200]), microseconds=rng.randrange(2)
        )
        rows.append(
            make_screening(
                screening_id,
                race=maybe_inject_edge_case(
                    race, "", "caucasian", f" {U}", "not_audited"
                ),
                label=maybe_inject_edge_case(label, 2, -1),
                score=maybe_inject_edge_case(
                    min(10, max(1, round(4.5 + 2 * risk))), -1, 0, 11, 70_000, -70_000
                ),
                raw_score=maybe_inject_edge_case(
                    round(risk, rng.choice([0, 1, 6])),
                    math.nan,
                    math.inf,
                    -math.inf,
                    -0.0,
                    0.0,
                ),
                person_id=maybe_inject_edge_case(
                    rng.choice([1, screening_id // 3, screening_id])
                ),
                agency_id=maybe_inject_edge_case(
                    rng.choice([1, 1, 1, 2, 3, 4]), 5, -(2**62)
                ),
                screened_at=maybe_inject_edge_case(
                    screened_at, datetime(1969, 12, 31, 23), datetime(2022, 1, 1)
                ),
                filed_at=screened_at + delay,
                sex=maybe_inject_edge_case(
                    rng.choice(["Male", "Male", "Female"]), "male", "Female ", ""
                ),
                age=maybe_inject_edge_case(
                    rng.choice([24, 25, 45, 46, rng.randrange(18, 70)]), -1, 999
                ),
                juv_fel_count=maybe_inject_edge_case(0, 1),
                juv_misd_count=maybe_inject_edge_case(0, 2),
                priors_count=maybe_inject_edge_case(
                    rng.choice([0, 0, 1, 3, 4]), -1, 60
                ),
                c_charge_degree=maybe_inject_edge_case(rng.choice("FM"), "f", ""),
                c_charge_desc=maybe_inject_edge_case(
                    rng.choice(["Theft", " THEFT ", "Café"]), 'a,"b"\n\\', "\tx"
                ),
            )
        )
    rows += rng.choices(rows, k=40) + [rows[0]] * 300
    rng.shuffle(rows)
    return rows


def _make_edge_case_predictions(
    rng: random.Random, screenings: list[dict]
) -> list[dict]:
    screened_at_by_id = {row["screening_id"]: row["screened_at"] for row in screenings}
    day = timedelta(hours=24)
    microsecond = timedelta(microseconds=1)
    delays = [0 * day, day, day + microsecond, -microsecond]
    rows = []
    for prediction_id in range(1200):
        screening_id = rng.choice([2, rng.randrange(950), rng.randrange(950)])
        rows.append(
            {
                "prediction_id": prediction_id,
                "screening_id": screening_id,
                "model_name": rng.choice(["a", "a", "b", ""]),
                "scored_at": (screened_at_by_id.get(screening_id) or START)
                + rng.choice(delays),
                "probability": rng.choice(
                    [rng.random(), 0.3, 0.0, 1.0, 1.5, math.nan, None]
                ),
                "pred": rng.choice([0, 1, 0, 1, 2, None]),
            }
        )
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _make_edge_case_reports(rng: random.Random) -> list[dict]:
    rows = [
        make_outcome_report(
            report_id,
            rng.choice([3, rng.randrange(200), rng.randrange(880, 920)]),
            label=rng.choice([0, 1, 0, 1, 2, None]),
            day=rng.randrange(3),
            year=rng.choice([2021, 2022, 2024]),
            erase=report_id % 29 == 0,
        )
        for report_id in range(500)
    ]
    rows += rng.choices(rows, k=30)
    rng.shuffle(rows)
    return rows


def _make_edge_case_exports() -> list[dict]:
    lines = [
        record(),
        record(),
        record(U, "0", "5", name='"Doe, ""J"""', charge="A\\B"),
        record(U, "0", "N/A", charge='"ends in \\"'),
        record(U, "1", '""', name='"N/A"', charge=" padded "),
        record(P, "+1", "-000000004", name='""""'),
        record(P, '"0', "9"),
        record(P, '"', "9"),
        record(P, "0", "2", name="#Ëlk", charge='"a,"'),
        record(P, "1", "6"),
        "",
        record(P, "2"),
        record(P, sex="male"),
        record(P, age=""),
        record("Other", age=""),
        record(age="2.5"),
        record(age=" 30"),
        record(score="1234567890"),
        record(label="٣"),
        record(label='""""'),
        record(charge='"never closed'),
        record() + ",",
        "   ",
        "#" + record(),
        "," * 30_000,
        HEADER + ",",
        "1,cut sho",
    ]
    return [
        make_export_file(1, "\n".join([HEADER, *lines])),
        make_export_file(2, "\r\n".join(["\ufeff" + HEADER, *lines, ""])),
        make_export_file(3, None, agency_id=None),
        make_export_file(4, "", agency_id=None),
        make_export_file(5, HEADER, agency_id=2),
        make_export_file(6, "<html>\n<p>Busy, try later</p>\n</html>\n", agency_id=2),
        make_export_file(7, f"{record(P)}\n{record(U, '0', '1')}\n"),
        make_export_file(8, f"\n{record(U)}"),
    ]


def _make_edge_case_requests() -> list[dict]:
    white, black = {"race": P}, {"race": U}
    cohorts = {
        "plain": ([white], [black]),
        "nested": (
            [white, white, white | {"sex": "Male"}],
            [black | {"c_charge_degree": "F"}],
        ),
        "null_entry": ([None, white], [None, black]),
        "only_null_entry": ([None], [{}]),
        "empty_text": ([{"race": ""}], [{"race": "Hispanic"}]),
        "overlap": ([white], [black, {"sex": "Female"}]),
        "everyone": ([{}], [black]),
        "empty": ([], [black]),
        "unset": (None, None),
    }
    return [
        {
            "spec_name": f"{name}_{positive_label}",
            "threshold": 4 + 3 * positive_label,
            "positive_label": positive_label,
            "privileged": privileged,
            "unprivileged": unprivileged,
        }
        for name, (privileged, unprivileged) in cohorts.items()
        for positive_label in (0, 1)
    ]

"""Builders for small test input tables. All policies, addresses and data errors are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from policyrisk.schema import (
    DATE_COLUMNS,
    OPTIONAL_COLUMNS,
    REQUIRED_COLUMNS,
    TRANSACTION_COLUMNS,
    TRANSACTION_TYPES,
)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
TRANSACTION_ARROW_SCHEMA = pa.schema(
    [(name, ARROW_TYPES[kind]) for name, kind in TRANSACTION_TYPES.items()]
)
SCHEMAS = {
    "policy_transactions": TRANSACTION_ARROW_SCHEMA,
    "transaction_feed": pa.schema(
        [
            ("message_id", pa.int64()),
            ("received_at", pa.timestamp("us")),
            *TRANSACTION_ARROW_SCHEMA,
        ]
    ),
    "extract_records": pa.schema(
        [
            ("file_id", pa.int64()),
            ("record_no", pa.int64()),
            ("record_text", pa.string()),
        ]
    ),
    "score_log": pa.schema(
        [
            ("score_id", pa.int64()),
            ("policy_id", pa.int64()),
            ("model_name", pa.string()),
            ("model_version", pa.int32()),
            ("scored_at", pa.timestamp("us")),
            ("probability", pa.float64()),
        ]
    ),
}

START_DATE = date(2019, 1, 1)
NAN = float("nan")

EDGE_CASE_VALUES = {
    "bigint": [None, 0, -7, 2**63 - 1, 2**63 - 2, -(2**63)],
    "int": [None, 0, -1, 10, 29, 30, 69, 70, 2**31 - 1],
    "double": [None, NAN, 0.0, -0.0, -2.9, 2.9, 500.0, 1e6],
    "string": [
        *(
            None,
            "",
            " ",
            " Miami ",
            "MIAMI",
            "Opa-Locka",
            "opa locka",
            "United Auto",
            "PEÑA",
            "peña",
        ),
        *(
            "Unknown",
            "a,b",
            'the "B" lot',
            "bay 4\\",
            "two\nlines",
            "cr\r\nlf",
            "lone\rcr",
            "x`y.z",
        ),
        *("all", "#1", "NA", '"', "\U0001f697", "�"),
    ],
    "date": [
        *(
            None,
            "",
            "TBD",
            "2/30/2019",
            "2/29/2020",
            "2019-01-05",
            "1/5/19",
            " 1/5/2019",
            "1/5/2019 ",
        ),
        *(
            "1/5/2019\n",
            "01/05/2019",
            "001/5/2019",
            "1/1/0000",
            "1/1/0001",
            "10/10/1582",
            "12/31/9999",
        ),
        *("1/5/+2019", "13/1/2019", "١/٥/٢٠١٩", "1/5/20190"),
    ],
}


def day(offset):
    """Format the date ``offset`` days from ``START_DATE`` as month/day/year."""
    if offset is None:
        return None
    dt = START_DATE + timedelta(days=offset)
    return f"{dt.month}/{dt.day}/{dt.year}"


def make_transaction(
    policy,
    kind="New Business",
    booked=0,
    start=0,
    end=181,
    endorsed=None,
    loss=None,
    **more,
):
    """Build a complete transaction row. Date arguments are day offsets from ``START_DATE``."""
    defaults = {"bigint": 1, "int": 1, "double": 500.0, "string": "Plain"}
    row = {name: defaults[kind] for name, kind in TRANSACTION_TYPES.items()}
    row |= dict.fromkeys(
        [*OPTIONAL_COLUMNS, "garaging_address_2", "non_renewal_reason"]
    )
    return row | {
        "policy_id": policy,
        "transaction_type": kind,
        "policy_transaction_date": day(booked),
        "policy_start_date": day(start),
        "policy_end_date": day(end),
        "effective_date_endorsement": day(endorsed),
        "claim_date_of_loss": day(loss),
        "garaging_address": f"{policy} Main St",
        **more,
    }


def make_message(message_id, row):
    """Wrap a transaction row in a feed message."""
    received_at = datetime(2019, 1, 5) + timedelta(hours=5 * (message_id % 97))
    return {"message_id": message_id, "received_at": received_at, **row}


def make_csv_record(values):
    """Serialize values as one CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def make_csv_file(rows, columns=TRANSACTION_COLUMNS):
    """Serialize rows as a list of CSV records, starting with the header."""
    header = [name.replace("_", " ").title() for name in columns]
    return [
        make_csv_record(header),
        *(make_csv_record([row.get(name) for name in columns]) for row in rows),
    ]


def make_extract_records(file_id, texts, first_no=0):
    """Build the ``extract_records`` rows for one file."""
    return [
        {"file_id": file_id, "record_no": record_no, "record_text": text}
        for record_no, text in enumerate(texts, first_no)
    ]


def make_dataframe(spark, rows, table="policy_transactions"):
    """Create a DataFrame from rows using the given input table's schema."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def write_part_file(data_dir, table, rows):
    """Add a Parquet part file to the table's directory and return its path."""
    table_dir = Path(data_dir, f"{table}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    part_path = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), part_path)
    return part_path


def write_tables(data_dir, n_parts=1, **rows_by_table):
    """Write all four input tables. Omitted tables are written empty."""
    for table in SCHEMAS:
        for part in range(n_parts):
            write_part_file(
                data_dir, table, rows_by_table.get(table, [])[part::n_parts]
            )
    return str(data_dir)


def make_edge_case_transactions(rng, n):
    """Generate rows with boundary dates, edge-case values in any column, duplicates and skew on one policy."""
    rows = []
    for _ in range(n):
        start = rng.choice([0, 0, 0, 45, 181, 400, 800])
        end = start + rng.choice([181, 181, 181, 20, 0])
        kind = rng.choice(
            ["New Business", "RENEWAL", "Endorsement"] * 5 + ["Cancel", "Claim"]
        )
        row = make_transaction(
            1 if rng.random() < 1 / 3 else rng.randrange(2, n // 5),
            kind,
            booked=start + rng.choice([0, 0, 1, 30]),
            start=start,
            end=end,
            endorsed=(
                start + rng.choice([-2, 0, 7, 8, 100])
                if kind == "Endorsement"
                else None
            ),
            loss=rng.choice(
                [start - 1, start + 14, start + 15, end - 14, end + 9, *[None] * 15]
            ),
            territory_code=rng.choice([1, 1, 1, 2, 2, 3, 4]),
            agency_code=rng.choice(["AG1", "ag1", "AG1", "AG2", "AG3"]),
            garaging_address=f"{rng.randrange(n * 2)} Oak Ave",
            policy_coverages_count=rng.choice([2, 3, 4, None]),
            written_premium_incr=rng.choice([0.0, 500.0, 120.5, -40.25]),
            incurred_loss_dcc_total=rng.choice([1000.0, -250.5]),
        )
        for name in rng.sample(TRANSACTION_COLUMNS, rng.choice([0, 2, 12])):
            row[name] = rng.choice(
                EDGE_CASE_VALUES[
                    "date" if name in DATE_COLUMNS else TRANSACTION_TYPES[name]
                ]
            )
        rows.append(row)
    near_duplicates = [
        row | {"rating_program": "PLAIN"} for row in rng.sample(rows, n // 10)
    ]
    rows += [
        *rng.sample(rows, n // 10),
        *near_duplicates,
        dict.fromkeys(TRANSACTION_COLUMNS),
    ]
    rng.shuffle(rows)
    return rows


def make_edge_case_records(rng):
    """Generate CSV extracts with valid, invalid and missing headers and deliberately malformed records."""
    rows = make_edge_case_transactions(rng, 150)
    numeric_edge_cases = [
        "$1,204.50",
        "2.5",
        "+3",
        " 3",
        "1e3",
        "1e999",
        "1d",
        ".5",
        "5.",
        "2147483648",
        "0x1",
        "N/A",
    ]
    for text in numeric_edge_cases:
        rows += [
            make_transaction(7, term=text),
            make_transaction(7, usage_index_max=text, policy_end_date="TBD"),
        ]
    rows.append(make_transaction(7, garaging_address_2='a "long", long note\n' * 5000))
    records = make_csv_file(rows)
    valid_record = make_csv_file([make_transaction(8)])[1]
    records += [
        records[0],
        "",
        valid_record + ",",
        valid_record[:-1],
        valid_record + '"',
        '"8"x' + valid_record[1:],
        '"8"' + valid_record[1:],
    ]
    shuffled_columns = [
        *rng.sample(REQUIRED_COLUMNS, len(REQUIRED_COLUMNS)),
        "export - batch + no",
    ]
    return [
        *make_extract_records(1, records),
        *make_extract_records(2, make_csv_file(rows[:40], shuffled_columns)),
        *make_extract_records(3, make_csv_file(rows[:3], REQUIRED_COLUMNS[2:])),
        *make_extract_records(
            4, make_csv_file(rows[:3], [*TRANSACTION_COLUMNS, "policy-id", "", ""])
        ),
        *make_extract_records(5, make_csv_file([])),
        *make_extract_records(6, [valid_record], first_no=1),
        *make_extract_records(7, ['Policy ID,"Term', valid_record]),
        *make_extract_records(8, ["", "", "x"]),
    ]


def make_edge_case_scores(rng, n):
    """Generate scores with timestamp and probability ties, invalid values, and unknown models and policies."""
    probabilities = [
        None,
        NAN,
        -0.1,
        1.5,
        0.0,
        -0.0,
        1.0,
        0.5,
        0.3,
        0.07,
        0.29,
        0.57,
        0.58,
    ]
    rows = [
        {
            "score_id": score_id,
            "policy_id": rng.choice([None, 0, 1, 1, *rng.sample(range(2, 140), 8)]),
            "model_name": rng.choice(["claim", "endorsement"] * 4 + ["Claim"]),
            "model_version": rng.choice([1, 1, 2, 2, 3]),
            "scored_at": datetime(2019, 3, rng.randrange(1, 5), 23, 30),
            "probability": rng.choice([rng.choice(probabilities), rng.random()]),
        }
        for score_id in range(n)
    ]
    return rows + rng.sample(rows, n // 10)


def write_edge_case_tables(data_dir, seed=1):
    """Write edge-case data for all four input tables, each split across several part files."""
    rng = random.Random(seed)
    existing_rows = make_edge_case_transactions(rng, 600)
    incoming_rows = make_edge_case_transactions(rng, 700)[:300] + rng.sample(
        existing_rows, 20
    )
    feed = [
        make_message(i, row)
        for i, row in enumerate(incoming_rows + rng.sample(incoming_rows, 40))
    ]
    return write_tables(
        data_dir,
        n_parts=3,
        policy_transactions=existing_rows,
        transaction_feed=feed + rng.sample(feed, 30),
        extract_records=make_edge_case_records(rng),
        score_log=make_edge_case_scores(rng, 1500),
    )

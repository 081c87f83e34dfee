"""Small edge-case test tables. All rows are synthetic, and malformed values are intentional."""

from datetime import datetime
from math import inf, nan

import pyarrow as pa
import pyarrow.parquet as pq

from fieldcast.sources.tables import JOB_FIELDS, SENSOR_FIELDS, TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

JOB_HEADER = ",".join(name.replace("_", " ").title() for name in JOB_FIELDS).replace(
    "Mpa", "MPa"
)
SENSOR_HEADER = ",".join(SENSOR_FIELDS)
# Strings that need an exact comparison to distinguish. The last two sort in reverse under UTF-16.
CONFUSABLE_STRINGS = [
    *(None, "", " ", "empty", "a", "A", "a "),
    *("\N{LATIN SMALL LETTER E WITH ACUTE}", "e\N{COMBINING ACUTE ACCENT}"),
    *("\N{FULLWIDTH TILDE}", "\N{GRINNING FACE}"),
]

BASE_JOB = dict.fromkeys(JOB_FIELDS, "x") | {
    "shift_hours": 12,
    "planned_days": 10,
    "distance_km": 20.5,
    "temp_c": 60.0,
    "pressure_mpa": 30.25,
    "tool_days": 7.9,
}
BASE_READING = {
    "vibration": 500,
    "failed_folder": 1,
    "acq_time": 1_000_000,
    "site": "north",
    "op_mode": "idle",
    "sub_component": "label1",
    "fail_utc": 1_000_100.5,
    "temperature": 60,
}


def make_job_line(**overrides):
    return ",".join(map(str, (BASE_JOB | overrides).values()))


def make_numbered_rows(key, base_row, overrides, start=1):
    return [
        {key: row_id} | base_row | override
        for row_id, override in enumerate(overrides, start)
    ]


def make_line_rows(lines_by_file):
    """Build numbered line rows from a mapping of file names to lines."""
    rows = [
        {"file_name": file_name, "line_no": line_no, "line_text": text}
        for file_name, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]
    return make_numbered_rows("line_id", {}, rows)


def write_tables(data_dir, rows_by_table):
    """Write every input table (empty if no rows are given) and return the directory path."""
    for table_name in TABLE_SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet",
            table_name,
            rows_by_table.get(table_name, []),
        )
    return str(data_dir)


def write_table(path, table_name, rows):
    schema = pa.schema(
        (column, ARROW_TYPES[dtype])
        for column, dtype in TABLE_SCHEMAS[table_name].items()
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


JOB_EXPORT_FILES = {
    "clean.csv": [
        JOB_HEADER,
        make_job_line(),
        make_job_line(),
        make_job_line(
            shift_hours=" +24 ", planned_days="024", distance_km=".5", temp_c="40."
        ),
        make_job_line(
            pressure_mpa="1.2E2", tool_days="-2.7", district="", remarks=' "hi" '
        ),
        JOB_HEADER,
        make_job_line(planned_days="-2147483648", tool_days="0", remarks=""),
        make_job_line(remarks='"one, two"'),
        "",
        "end of export",
    ],
    "damaged.csv": [
        JOB_HEADER.upper(),
        make_job_line(),
        *(
            make_job_line(tool_days=text)
            for text in ["", "NaN", "Infinity", "1e999", "14d", "0x1p3"]
        ),
        *(make_job_line(temp_c=text) for text in [".", "1e", "\t5", "1_0", "- 1"]),
        *(
            make_job_line(shift_hours=text)
            for text in ["12.0", "2147483648", "١٢", "+"]
        ),
        make_job_line(planned_days="n/a", tool_days="n/a"),
        "," * 17,
    ],
    "header_only.csv": [JOB_HEADER],
    "other_header.csv": [JOB_HEADER + " ,,Job Ref", make_job_line(tool_days="3e9")],
}

SENSOR_FILES = {
    "clean.csv": [
        SENSOR_HEADER,
        '500,1,1000000,"north, yard B",idle,label1,1000100.5,60',
        '"501",1,1000000,"",idle ,"label3",1086400.9,+61',
        "502,1,1000000,south,idle,label6,1086401,-5",
        "503,0,1000000,south,idle,label6,NaN,60",
        ",,,,,,,",
        "",
    ],
    "damaged.csv": [
        "1,1,1,first,line,label1,2,1",
        "500,1,1000000,north,idle,label1,1.0001e6",
        "500,1,1000000,north,idle,label1,1000100.5,60,extra",
        "9223372036854775808,1,1000000,north,idle,label1,1000100.5,71.5",
        "500,2147483648,1000000,north,idle,label1,14d,60",
        SENSOR_HEADER,
        "junk",
    ],
    "header_only.csv": [SENSOR_HEADER],
}

JOB_OVERRIDES = [
    {},
    {},
    dict.fromkeys(JOB_FIELDS),
    *(
        {"district": text, "job_ref": text, "temp_c": 3.0 * n}
        for n, text in enumerate(CONFUSABLE_STRINGS)
    ),
    *(
        {"tool_days": days}
        for days in [0.0, -0.0, 0.6, -2.7, 3e9, -2.5e9, None, nan, inf]
    ),
    *({"distance_km": value} for value in [0.0, -0.0, -999.25, None, nan, -inf]),
    *({"planned_days": days} for days in [0, -1, None, -(2**31)]),
    {"shift_hours": 24, "tool_model": "y", "pressure_mpa": 0.1 + 0.2},
    {
        "remarks": ' a,"b"\\\r\nc\n',
        "rig_code": "007",
        "job_status": "null",
        "crew_code": "",
    },
]

READING_OVERRIDES = [
    {},
    {},
    dict.fromkeys(SENSOR_FIELDS),
    *(
        {"site": text, "temperature": n - 3}
        for n, text in enumerate(CONFUSABLE_STRINGS)
    ),
    *(
        {"fail_utc": 1_000_000 + offset}
        for offset in [-1.0, -0.5, 0.0, 86400.9, 86401.0, 1e30, -1e30]
    ),
    *({"fail_utc": value} for value in [None, nan, inf, -inf, -0.0]),
    *(
        {"sub_component": name}
        for name in ["label2", "label3", "label6", "Label1", "", None]
    ),
    *({"failed_folder": flag} for flag in [0, 2, -1, None]),
    {"acq_time": 0, "fail_utc": -0.5},
    {"acq_time": -1, "fail_utc": 0.0},
    {"acq_time": -(2**63)},
    {"acq_time": 2**63 - 1},
    {"acq_time": None},
    {"vibration": None, "temperature": None, "op_mode": None},
    {"vibration": 4294967295, "op_mode": "m" * 640},
]

LIVE_OVERRIDES = [
    {},
    {"site": "new", "temperature": 999, "received_at": datetime(2025, 1, 9)},
    {"site": "new", "op_mode": "new", "vibration": 1},
    {"site": None, "op_mode": None, "vibration": None, "temperature": None},
    {"site": "NORTH", "op_mode": ""},
]
LIVE_ROWS = make_numbered_rows(
    "reading_id", BASE_READING | {"received_at": datetime(2025, 1, 2)}, LIVE_OVERRIDES
)

BASE_CALL = {
    "called_at": datetime(2024, 12, 1, 23, 59, 59, 999999),
    "caller": "crew",
    "called_class": "label1",
    "true_class": "label1",
}
CALL_OVERRIDES = [
    {},
    {"called_at": datetime(2024, 12, 2)},
    {"called_at": None, "caller": None},
    {"called_class": "Label1", "caller": "alarm"},
    {"called_class": None},
    {"called_class": None, "true_class": "empty"},
    {"true_class": "label5"},
    {"true_class": None},
]
CALL_ROWS = make_numbered_rows("call_id", BASE_CALL, CALL_OVERRIDES)

NEW_JOB_OVERRIDES = [
    {"district": "new", "tool_model": "new"},
    {"tool_model": "z"},
    *JOB_OVERRIDES[::2],
]

ROWS_BY_TABLE = {
    "job_lines": make_line_rows(JOB_EXPORT_FILES)[::-1],
    "sensor_lines": make_line_rows(SENSOR_FILES),
    "tool_jobs": make_numbered_rows("record_id", BASE_JOB, JOB_OVERRIDES),
    "new_jobs": make_numbered_rows(
        "record_id", BASE_JOB, NEW_JOB_OVERRIDES, start=1000
    ),
    "sensor_readings": make_numbered_rows(
        "reading_id", BASE_READING, READING_OVERRIDES
    ),
    "live_readings": LIVE_ROWS + LIVE_ROWS[1:3] * 3,
    "failure_calls": CALL_ROWS + CALL_ROWS[:4] * 3,
}

"""Build a data directory of deliberately corrupted copies of valid logs. All corruption is synthetic."""

import random
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq

from moatlog.sources.tables import SCHEMAS
from tests.support import write_parquet

NOISE_TOKENS = [
    '"',
    '""',
    "\\",
    '\\"',
    "\\\\",
    "=",
    " ",
    "  ",
    ",",
    ", ",
    ";",
    ":",
    "|",
    "\\|",
    "[",
    "]",
    "(",
    ")",
    "é",
    "𝄞",
    "\t",
    "\n",
    ".",
]
EDGE_CASE_SESSION_VALUES = {
    "srcip": [
        "",
        "N/A",
        "FD00::A",
        "fd00:0::a",
        "::ffff:10.0.0.9",
        "224.0.0.5",
        "10.0.0.53",
    ],
    "dstip": [
        "10.0.0.053",
        "ff02::1",
        "ff05::1",
        "100.64.0.0",
        "203.0.113.255",
        "10.0.0.53",
    ],
    "transip": ["", "10.0.0.1", "127.0.0.1", "fe80::1"],
    "dstport": [-1, 0, 65535, 65536],
    "proto": [-1, 0, 58, 132, 255, 256],
    "duration": [0, 9_223_372_036, 9_223_372_037],
    "srcuser": ["", "É", "é"],
    "devname": ["", "FW-Core"],
}


def _corrupt_line(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(6)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(NOISE_TOKENS)
            + text[position + rng.randrange(3) :]
        )
    return text[: rng.randrange(len(text) + 1)] if rng.random() < 0.15 else text


def _corrupt_session(rng: random.Random, log: dict) -> dict:
    nulls = {
        name: None
        for name in log
        if name not in ("log_id", "ts", "received_at") and rng.random() < 0.05
    }
    edge_cases = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_SESSION_VALUES.items()
        if rng.random() < 0.1
    }
    return {
        **log,
        **nulls,
        **edge_cases,
        "ts": log["ts"] + timedelta(microseconds=rng.choice([-1, 0, 999_999])),
    }


def write_corrupted_copy(source: Path, target: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    for name, schema in SCHEMAS.items():
        file = f"{name}.parquet"
        if name.endswith("_syslog"):
            lines = pq.read_table(source / file).to_pylist()
            write_parquet(
                target / file,
                schema,
                [
                    {**line, "value": _corrupt_line(rng, line["value"])}
                    for line in lines
                ],
            )
        elif name == "fw_traffic":
            logs = [
                _corrupt_session(rng, log)
                for log in pq.read_table(source / file).to_pylist()
            ]
            logs = [{**log, "log_id": log_id} for log_id, log in enumerate(logs)]
            # Simulate skew: duplicates of a single record make up a third of all rows.
            logs += [logs[len(logs) // 2]] * (len(logs) // 2)
            write_parquet(target / file, schema, rng.sample(logs, len(logs)))
        else:
            shutil.copyfile(source / file, target / file)

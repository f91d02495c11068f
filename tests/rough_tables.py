"""Copy test tables as multi-file datasets with skewed keys, all-null columns and edge cases."""

import datetime

import pyarrow as pa
import pyarrow.parquet as pq

from gapfit.sources.tables import SCHEMAS
from tests.helpers import NAN

# Synthetic test data: labels with special characters, and edge-case or malformed CSV lines.
EDGE_CASE_LABELS = [
    "it's",
    "${env:HOME}",
    'a,"b"\r\nc\\',
    " padded ",
    "\U0001f3e0",
    "\uff5e",
    "#1",
]
EDGE_CASE_TRANSACTION_LINES = [
    "   ",
    ",,",
    "1,2,2018-01-01,",
    "+7,.5e1,2016-02-29",
    "7,1.,2018-02-29",
    "9223372036854775807,NaN,",
    "9223372036854775808,0.1,2018-01-01",
    "\uff17,0.1,2018-01-01",
    "7,nan,2018-01-01",
    "7,1.5d,2018-01-01",
    "7,Infinity,2018-01-01",
    "7,\t0.1,2018-01-01",
    "7,0.1,2018-1-1",
    '" 7 ","",""',
    "7," * 30_000,
]


def write_edge_case_tables(source_dir, target_dir):
    for table_name in SCHEMAS:
        source_table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        records = source_table.to_pylist()
        _EDGE_CASE_MUTATORS.get(
            table_name.removesuffix("_2016").removesuffix("_2017"), list.reverse
        )(records)
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            part_table = pa.Table.from_pylist(records[part::3], source_table.schema)
            pq.write_table(part_table, table_dir / f"part-{part}.parquet")
    return str(target_dir)


def _add_property_edge_cases(records):
    for index, record in enumerate(records):
        record.update(storytypeid=None, numberofstories=None, poolsizesum=None)
        if index % 3 == 0:
            record["regionidcity"] = 404
        if index % 41 == 0:
            record.update(heatingorsystemtypeid=-2, bathroomcnt=NAN, yearbuilt=NAN)
        if index % 11 == 0:
            record["propertyzoningdesc"] = EDGE_CASE_LABELS[
                index % len(EDGE_CASE_LABELS)
            ]
    records[1].update(dict.fromkeys(set(records[1]) - {"parcelid"}))


def _add_transaction_edge_cases(records):
    hot_key_record = next(record for record in records if all(record.values()))
    records += [hot_key_record] * (len(records) // 2)
    records += [
        dict.fromkeys(hot_key_record),
        hot_key_record | {"logerror": NAN},
        hot_key_record | {"transactiondate": None},
        hot_key_record | {"transactiondate": datetime.date(2019, 3, 31)},
        hot_key_record | {"parcelid": -1},
    ]


def _add_restaurant_edge_cases(records):
    for index, record in enumerate(records):
        record.update(p2=record["p1"], p3=4, p5=0.1)
        if index % 9 == 0:
            record["restaurant_type"] = EDGE_CASE_LABELS[index % len(EDGE_CASE_LABELS)]
        if index % 13 == 0:
            record["city_group"] = None


def _add_transaction_line_edge_cases(records):
    for line_no, text in enumerate(EDGE_CASE_TRANSACTION_LINES, start=2):
        records.append(
            {"file_name": "a_headless_file", "line_no": line_no, "line_text": text}
        )
    records += [records[5]] * (len(records) // 2)


_EDGE_CASE_MUTATORS = {
    "properties": _add_property_edge_cases,
    "transactions": _add_transaction_edge_cases,
    "restaurants": _add_restaurant_edge_cases,
    "transaction_lines": _add_transaction_line_edge_cases,
}

"""Column names and schemas for flow records."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

ID_COLUMNS = ("uid", "community_id")
ADDRESS_COLUMNS = ("src_ip_zeek", "dest_ip_zeek")
PORT_COLUMNS = ("src_port_zeek", "dest_port_zeek")
CATEGORICAL_COLUMNS = ("proto", "service", "conn_state", "history")
MEASURE_COLUMNS = (
    "duration",
    "orig_bytes",
    "resp_bytes",
    "orig_pkts",
    "resp_pkts",
    "orig_ip_bytes",
    "resp_ip_bytes",
    "missed_bytes",
)
LOCAL_FLAG_COLUMNS = ("local_orig", "local_resp")
TEXT_LABEL_COLUMNS = (
    "label_tactic",
    "label_technique",
    "label_cve",
    "mitre_attack_tactics",
)

# Some exports record addresses and ports twice. Map each alias column to its main column.
ALIAS_COLUMNS = {
    "src_ip": "src_ip_zeek",
    "dest_ip": "dest_ip_zeek",
    "src_port": "src_port_zeek",
    "dest_port": "dest_port_zeek",
}

FLOW_COLUMNS = (
    *ID_COLUMNS,
    "datetime",
    "ts",
    *ADDRESS_COLUMNS,
    *PORT_COLUMNS,
    *CATEGORICAL_COLUMNS,
    *MEASURE_COLUMNS,
    "vlan",
    *LOCAL_FLAG_COLUMNS,
    "label_binary",
    *TEXT_LABEL_COLUMNS,
    *ALIAS_COLUMNS,
)
NUMERIC_COLUMNS = ("ts", *PORT_COLUMNS, *MEASURE_COLUMNS, "vlan")
ARCHIVE_COLUMNS = tuple(
    name for name in FLOW_COLUMNS if name != "vlan" and name not in ALIAS_COLUMNS
)

_CLEAN_TYPES = {
    "row_id": LongType(),
    "datetime": TimestampType(),
    **dict.fromkeys(NUMERIC_COLUMNS, DoubleType()),
    **dict.fromkeys((*LOCAL_FLAG_COLUMNS, "label_binary"), BooleanType()),
}


def string_schema(*columns: str) -> StructType:
    """Build an all-string schema for `columns`, matching the raw input."""
    return StructType([StructField(name, StringType()) for name in columns])


def clean_schema(*columns: str) -> StructType:
    """Build the post-cleaning schema for `columns`. Unknown columns default to string."""
    return StructType(
        [StructField(name, _CLEAN_TYPES.get(name, StringType())) for name in columns]
    )


RAW_SCHEMA = StructType(
    [*clean_schema("row_id"), *string_schema("source_file", *FLOW_COLUMNS)]
)
ARCHIVE_SCHEMA = clean_schema("row_id", *ARCHIVE_COLUMNS)
LABEL_UPDATE_SCHEMA = StructType(
    [
        StructField("update_id", LongType()),
        StructField("uid", StringType()),
        StructField("changed_at", TimestampType()),
        *string_schema("label_binary", "label_tactic", "label_technique", "label_cve"),
    ]
)

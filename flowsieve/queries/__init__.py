"""Named queries over a data folder, each a function of `(spark, data_dir)`.

A data folder holds Parquet tables called `<name>.parquet`:

- `raw_flows`: the current delivery as strings, with `row_id` (load order) and `source_file`
- `branch_flows` and `probe_flows`: deliveries with a legacy and a minimal schema, respectively
- `flow_archive`: the cleaned and typed flows of earlier deliveries
- `label_updates`: analysts' corrections to archived labels

Queries that write take an `output_dir`. Without one they write to scratch space, which lasts as
long as the application. Each `*_sql` module holds reference DuckDB SQL for the corresponding query
module, and the tests compare their results.
"""

TOPICS = (
    "cleaning",
    "duplicates",
    "reports",
    "profiles",
    "audits",
    "statistics",
    "traffic",
    "storage",
    "learning",
)

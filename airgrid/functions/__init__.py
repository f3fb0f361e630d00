"""Column-level helpers and the fixed vocabularies of the hourly files."""

from airgrid.functions.columns import (
    add_days,
    calendar_parts,
    clean_measurement,
    convert_value,
    epoch_seconds,
    file_group_of,
    file_year_of,
    format_percent,
    local_timestamp,
    one_hot_columns,
    site_code,
    stem_of,
)

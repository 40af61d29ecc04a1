FROM ${daily_rows}

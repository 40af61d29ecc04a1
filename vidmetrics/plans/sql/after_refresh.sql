WITH batch AS ${refreshed_rows}
FROM ${merged_batch}

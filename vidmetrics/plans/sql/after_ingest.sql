WITH batch AS ${ingested_rows}
FROM ${merged_batch}

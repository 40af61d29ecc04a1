WITH batch AS ${combined_stage}
FROM ${merged_batch}

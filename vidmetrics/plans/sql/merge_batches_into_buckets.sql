FROM ${resume_staged_batches}

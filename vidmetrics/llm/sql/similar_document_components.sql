SELECT * EXCLUDE (n_links) FROM ${similar_document_links}

SELECT * EXCLUDE (request_key, page_no, item) FROM ${payload_rows}

SELECT * FROM ${log_searches}

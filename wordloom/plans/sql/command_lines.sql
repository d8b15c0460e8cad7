SELECT line_no, log_name, line FROM editor_log
WHERE starts_with(upper(regexp_replace(line, '^[\x00-\x20]+', '')), '<COMMAND')

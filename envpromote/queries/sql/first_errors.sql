SELECT run_id, line_no, line FROM log_lines WHERE line_no <= 10 AND is_error

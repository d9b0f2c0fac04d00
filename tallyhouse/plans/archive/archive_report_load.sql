SELECT report_id, edition, line_no, grain, state, year, month, day, hour, sales FROM archived_totals

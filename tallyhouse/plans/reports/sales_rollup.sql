SELECT grain, state, year, month, day, hour, sales FROM report_totals

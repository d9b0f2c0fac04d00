"""Sales report outputs: text, typed totals and a spreadsheet."""

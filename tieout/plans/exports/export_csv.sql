SELECT * FROM manual_entries

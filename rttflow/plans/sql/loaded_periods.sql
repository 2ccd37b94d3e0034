SELECT chunk, period_date, file_name FROM decided WHERE loaded

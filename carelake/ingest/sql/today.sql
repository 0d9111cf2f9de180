-- The day on which rows are judged.
DATE '2023-06-30'

-- The day on which rejected rows are judged again.
DATE '2023-07-07'

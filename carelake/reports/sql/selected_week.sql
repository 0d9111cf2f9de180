-- The week that the reports are asked for.
DATE '2022-10-28'

-- The selected week's ten largest rises between county totals with the same prefix.
SELECT * EXCLUDE week FROM ({{state_covid_increase_all_weeks}}) WHERE week = ({{selected_week}})

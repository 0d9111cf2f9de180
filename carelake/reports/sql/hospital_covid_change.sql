-- The selected week's ten largest changes by hospital name and city.
SELECT * EXCLUDE week FROM ({{hospital_covid_change_all_weeks}}) WHERE week = ({{selected_week}})

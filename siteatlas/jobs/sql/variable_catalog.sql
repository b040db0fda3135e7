-- Variables of the 2019 five-year survey.
SELECT name, label, concept FROM census_variables WHERE year = 2019 AND dataset = 'acs5'

SELECT CAST(age AS INTEGER) AS age, department_id, population FROM population

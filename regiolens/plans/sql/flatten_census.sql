SELECT area, department, age, population FROM flat_census

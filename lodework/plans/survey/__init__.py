"""International pay survey analysis: respondent demographics and pay gaps by gender, age, job and country."""

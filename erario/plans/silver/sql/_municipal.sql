SELECT * FROM revenue_lines WHERE nivel_gobierno = 'M'

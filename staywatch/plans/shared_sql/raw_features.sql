CAST([{{features}}] AS DOUBLE[])

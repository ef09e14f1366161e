"""Column expressions for dates, prices, framed Avro values and JSON documents."""

SELECT * FROM {{parsed_readings}}
QUALIFY line_no = min(line_no) OVER (PARTITION BY meter_id, read_on)

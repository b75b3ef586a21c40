FROM compliance_reports WHERE generated_at >= TIMESTAMP '2017-01-15'

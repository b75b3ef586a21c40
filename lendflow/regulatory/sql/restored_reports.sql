FROM compliance_reports

-- uses: data_health
select issue_type, issue_count from data_health where issue_type <> 'Not Delivered'

SELECT * FROM quality_suite WHERE test_name = 'check_support_assignee'

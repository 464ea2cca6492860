SELECT * FROM quality_suite WHERE test_name = 'check_close_order'

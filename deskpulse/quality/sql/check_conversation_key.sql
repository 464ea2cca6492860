SELECT * FROM quality_suite WHERE test_name = 'check_conversation_key'

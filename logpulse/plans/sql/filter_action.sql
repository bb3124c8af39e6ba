SELECT * FROM actions WHERE action_type = '2'

SELECT 'errorLog' AS topic, line AS value FROM lines WHERE starts_with(line, '错误ID:')

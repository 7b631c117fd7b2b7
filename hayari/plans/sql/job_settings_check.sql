SELECT job, k, status FROM ({{checked_settings}})

SELECT bug_id, changed_at, what,
       nullif(regexp_extract(what, 'Windows|Mac|Linux|Unix|Solaris|All'), '') AS keyword,
       coalesce(list_position(['Windows', 'Mac', 'Linux', 'Unix', 'Solaris', 'All'], keyword), 0)::INT AS code
FROM op_sys_log

SELECT
    trip_id,
    change_id,
    changed_at,
    change_type = 'delete' AS deleted,
    if(change_type = 'upsert', COLUMNS('datetime|passenger|distance|fare|location'), NULL)
FROM winning_changes

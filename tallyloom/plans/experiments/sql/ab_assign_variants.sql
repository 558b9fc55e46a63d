-- Split all users evenly between the old and the new website, without stored state.
SELECT user_id, ('0x' || md5('site:' || user_id)[1:8])::BIGINT AS hash_value,
       if(hash_value / 2 ** 32 < 0.5, 'control', 'treatment') AS variant
FROM user_profiles
